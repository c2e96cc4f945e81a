WITH marked AS (
    SELECT qid, assid, stuid, mark FROM evaluations JOIN questions USING (qid) WHERE mark IS NOT NULL
), with_rest AS (
    SELECT a.qid, a.stuid, a.mark, sum(b.mark) AS rest
    FROM marked a
    JOIN marked b ON b.stuid = a.stuid AND b.assid = a.assid AND b.qid <> a.qid
    GROUP BY ALL
), fit AS (
    SELECT qid, corr(mark, rest) AS discrimination
    FROM with_rest
    GROUP BY qid
    HAVING count(DISTINCT mark) > 1 AND count(DISTINCT rest) > 1
)
SELECT q.qid, count(v.qid) AS responses,
       count(v.qid) FILTER (mark IS NULL AND regexp_full_match(coalesce(v.grade, ''), '[\s\v]*')) AS blanks,
       count(v.qid) FILTER (mark < minmarks OR mark > maxmarks) AS out_of_range,
       avg(mark) AS mean_mark, median(mark::DOUBLE) AS median_mark, max(discrimination) AS discrimination
FROM questions q
LEFT JOIN evaluations v ON v.qid = q.qid
LEFT JOIN fit ON fit.qid = q.qid
GROUP BY q.qid
