-- uses: counted_enrolments
SELECT s.sid, s.name, count(*) FILTER (e.sex = 'male') AS boys, count(*) FILTER (e.sex = 'female') AS girls,
       boys + girls AS students, (SELECT count(DISTINCT story_id) FROM stories t WHERE t.sid = s.sid) AS stories
FROM schools s
LEFT JOIN counted_enrolments e ON e.sid = s.sid AND e.ayid = 102
GROUP BY s.sid, s.name
