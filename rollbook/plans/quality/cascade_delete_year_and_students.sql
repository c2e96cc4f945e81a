WITH withdrawn AS (SELECT stuid FROM students WHERE status = 0),
old_programme AS (SELECT pid FROM programmes WHERE ayid = 101),
old_assessment AS (SELECT assid FROM assessments SEMI JOIN old_programme USING (pid)),
old_question AS (SELECT qid FROM questions SEMI JOIN old_assessment USING (assid)),
fate (table_name, row_id, goes) AS (
    SELECT 'students', stuid, status = 0 FROM students
    UNION ALL SELECT 'enrolments', stuid, ayid = 101 OR stuid IN (FROM withdrawn) FROM enrolments
    UNION ALL SELECT 'programmes', pid, true FROM old_programme
    UNION ALL SELECT 'assessments', assid, true FROM old_assessment
    UNION ALL SELECT 'questions', qid, true FROM old_question
    UNION ALL SELECT 'evaluations', qid, qid IN (FROM old_question) OR stuid IN (FROM withdrawn) FROM evaluations
)
SELECT table_name, row_id, count(*) FILTER (goes) AS deleted, count(*) FILTER (NOT goes) AS kept
FROM fate
GROUP BY ALL
HAVING bool_or(goes)
