-- uses: scoped_bands, baseline_cohort
SELECT b.*, total, (20000 * students + total) // (2 * total) / 100 AS pct
FROM (
    SELECT level, scope_id, pid, cohort, band, sum(num)::BIGINT AS students
    FROM scoped_bands WHERE baseline GROUP BY ALL
) b
JOIN baseline_cohort USING (level, scope_id, pid, cohort)
