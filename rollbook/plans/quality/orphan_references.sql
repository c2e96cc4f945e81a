WITH orphan (table_name, column_name, value) AS (
    SELECT 'boundaries', 'parent', parent FROM boundaries
    WHERE parent <> 0 AND parent NOT IN (SELECT bid FROM boundaries)
    UNION ALL SELECT 'schools', 'bid', bid FROM schools ANTI JOIN boundaries USING (bid)
    UNION ALL SELECT 'classes', 'sid', sid FROM classes ANTI JOIN schools USING (sid)
    UNION ALL SELECT 'stories', 'sid', sid FROM stories ANTI JOIN schools USING (sid)
    UNION ALL SELECT 'enrolments', 'stuid', stuid FROM enrolments ANTI JOIN students USING (stuid)
    UNION ALL SELECT 'enrolments', 'clid', clid FROM enrolments ANTI JOIN classes USING (clid)
    UNION ALL SELECT 'evaluations', 'stuid', stuid FROM evaluations ANTI JOIN students USING (stuid)
    UNION ALL SELECT 'evaluations', 'qid', qid FROM evaluations ANTI JOIN questions USING (qid)
    UNION ALL SELECT 'questions', 'assid', assid FROM questions ANTI JOIN assessments USING (assid)
    UNION ALL SELECT 'assessments', 'pid', pid FROM assessments ANTI JOIN programmes USING (pid)
)
SELECT *, count(*) AS n FROM orphan WHERE value IS NOT NULL GROUP BY ALL
