-- uses: school_scores, school_scopes
SELECT *, girls_mean / nullif(boys_mean, 0) AS parity
FROM (
    SELECT level, scope_id, assid, count(*) FILTER (sex = 'male') AS boys, count(*) FILTER (sex = 'female') AS girls,
           avg(score) FILTER (sex = 'male') AS boys_mean, avg(score) FILTER (sex = 'female') AS girls_mean
    FROM school_scores
    JOIN school_scopes USING (sid)
    WHERE sex IN ('male', 'female')
    GROUP BY level, scope_id, assid
)
