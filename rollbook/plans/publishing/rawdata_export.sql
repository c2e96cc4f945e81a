-- uses: class_participants, school_scopes
SELECT qid, stuid, clid, pid, assid, d.scope_id AS district_id, d.name AS district, p.sid, s.name AS school, cohort,
       p.sex, mt, mark::DOUBLE AS mark, nullif(regexp_replace(v.grade, '^[\s\v]+|[\s\v]+$', '', 'g'), '') AS grade
FROM evaluations v
JOIN questions USING (qid)
JOIN class_participants p USING (stuid, assid)
JOIN schools s ON s.sid = p.sid
LEFT JOIN school_scopes d ON d.sid = p.sid AND d.depth = 1
