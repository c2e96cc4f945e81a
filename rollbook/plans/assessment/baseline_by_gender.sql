-- uses: scoped_bands, baseline_cohort
WITH counts AS (
    SELECT b.*, if(gender = 'Boys', boys, girls) AS total
    FROM (
        SELECT level, scope_id, pid, cohort, if(sex = 'male', 'Boys', 'Girls') AS gender, band,
               sum(num)::BIGINT AS students
        FROM scoped_bands WHERE baseline AND sex IN ('male', 'female') GROUP BY ALL
    ) b
    JOIN baseline_cohort USING (level, scope_id, pid, cohort)
)
SELECT *, (20000 * students + total) // (2 * total) / 100 AS pct FROM counts
