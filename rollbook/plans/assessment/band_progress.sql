-- uses: scoped_bands, assessed_totals
SELECT level, scope_id, cohort, assid, band, pid, assessment, start_date,
       dense_rank() OVER (PARTITION BY level, scope_id, pid, cohort ORDER BY start_date NULLS LAST, assid)::INT AS pos,
       students, total, (20000 * students + total) // (2 * total) / 100 AS pct
FROM (SELECT level, scope_id, cohort, assid, band, sum(num)::BIGINT AS students FROM scoped_bands GROUP BY ALL)
JOIN assessed_totals USING (level, scope_id, cohort, assid)
