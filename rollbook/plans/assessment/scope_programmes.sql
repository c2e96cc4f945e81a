-- uses: scoped_bands
SELECT DISTINCT level, scope_id, pid, name, year(start_date)::INT AS year, partner
FROM scoped_bands
JOIN programmes USING (pid)
WHERE partner IS NOT NULL
