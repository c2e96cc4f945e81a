WITH sums AS (
    SELECT stuid, assid, count(*) AS answered, (100 * sum(mark))::HUGEINT AS got, (100 * sum(maxmarks))::HUGEINT AS most
    FROM evaluations
    JOIN questions USING (qid)
    WHERE mark IS NOT NULL AND assid IS NOT NULL AND maxmarks > 0
    GROUP BY stuid, assid
), scored AS (
    SELECT stuid, assid, answered, (20000 * least(greatest(got, 0), most) + most) // (2 * most) / 100 AS score
    FROM sums
)
SELECT *, rank() OVER (PARTITION BY assid ORDER BY score DESC) AS place, count(*) OVER (PARTITION BY assid) AS sitters
FROM scored
