-- uses: score_pairs
WITH line AS (
    SELECT pid, covar_pop(later, earlier) / var_pop(earlier) AS slope, avg(later) - slope * avg(earlier) AS intercept
    FROM score_pairs
    GROUP BY pid
    HAVING count(DISTINCT earlier) > 1
)
SELECT pid, sid, count(*) AS students, slope, intercept, avg(later) AS actual,
       avg(intercept + slope * earlier) AS expected, actual - expected AS value_added
FROM score_pairs
JOIN line USING (pid)
GROUP BY pid, sid, slope, intercept
