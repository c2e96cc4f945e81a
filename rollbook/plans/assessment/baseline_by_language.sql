-- uses: scoped_bands, baseline_language_totals
SELECT b.*, total, (20000 * students + total) // (2 * total) / 100 AS pct
FROM (
    SELECT level, scope_id, pid, cohort, upper(mt[1]) || lower(mt[2:]) AS language, band, sum(num)::BIGINT AS students
    FROM scoped_bands WHERE baseline GROUP BY ALL
) b
JOIN baseline_language_totals USING (level, scope_id, pid, cohort, language)
