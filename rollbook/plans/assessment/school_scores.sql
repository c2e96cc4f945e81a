-- uses: class_participants, student_scores
-- Each participant's score once per school.
SELECT DISTINCT stuid, sid, assid, pid, sex, score, round(100 * score)::BIGINT AS hundredths
FROM class_participants
JOIN student_scores USING (stuid, assid)
