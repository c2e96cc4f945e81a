-- uses: scope_programmes
SELECT level, scope_id,
       string_agg(concat(name, '|', year, '|', pid, '|', partner), ',' ORDER BY concat(year, '-', pid)) AS packed,
       string_agg(concat(partner, '-', name, ' (', year, ')'), '; ' ORDER BY concat(year, '-', pid)) AS labels
FROM scope_programmes
GROUP BY level, scope_id
