-- uses: school_scores, stored_paths
SELECT m.*,
       rank() OVER (PARTITION BY assid, l3_id ORDER BY mean_score DESC) AS l3_rank,
       rank() OVER (PARTITION BY assid, l2_id ORDER BY mean_score DESC) AS l2_rank,
       rank() OVER (PARTITION BY assid, l1_id ORDER BY mean_score DESC) AS l1_rank
FROM (
    SELECT assid, sid, count(*) AS students, (2 * sum(hundredths) + count(*)) // (2 * count(*)) / 100 AS mean_score
    FROM school_scores GROUP BY assid, sid
) m
JOIN stored_paths USING (sid)
