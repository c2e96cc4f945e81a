-- The band of each student who has one, per assessment.
WITH answer AS (
    SELECT stuid, assid, kind, mark, maxmarks, regexp_replace(v.grade, '^[\s\v]+|[\s\v]+$', '', 'g') AS grade
    FROM evaluations v
    JOIN questions USING (qid)
    JOIN assessments USING (assid)
    JOIN programmes USING (pid)
)
SELECT stuid, assid, min(grade) AS band
FROM answer
WHERE kind = 'grade' AND grade <> ''
GROUP BY stuid, assid
UNION ALL
SELECT stuid, assid, least(4, greatest(0, (500 * sum(mark))::HUGEINT // (100 * sum(maxmarks))::HUGEINT))::VARCHAR
FROM answer
WHERE kind = 'mark' AND mark IS NOT NULL AND maxmarks > 0
GROUP BY stuid, assid
