-- uses: school_scores, student_scores, final_assessments
-- Each final participant's mean baseline score and final score, once per school.
SELECT f.stuid, f.sid, f.pid, sum(round(100 * b.score)) / (100 * count(*)) AS earlier, f.score AS later,
       sum(f.hundredths - round(100 * b.score)::BIGINT) > 0 AS improved
FROM school_scores f
SEMI JOIN final_assessments USING (assid)
JOIN assessments a ON a.pid = f.pid AND a.baseline
JOIN student_scores b ON b.stuid = f.stuid AND b.assid = a.assid
GROUP BY f.stuid, f.sid, f.pid, f.score
