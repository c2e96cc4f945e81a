-- Each student once per assessment and class through which they take part.
SELECT DISTINCT p.stuid, s.sid, a.assid, c.clid, p.sex, coalesce(p.mt, 'Not known') AS mt, g.pid,
       regexp_replace(c.name, '^[\s\v]+|[\s\v]+$', '', 'g') AS cohort
FROM evaluations v
JOIN questions q ON q.qid = v.qid
JOIN assessments a ON a.assid = q.assid
JOIN programmes g ON g.pid = a.pid
JOIN students p ON p.stuid = v.stuid
JOIN enrolments e ON e.stuid = v.stuid AND e.ayid = g.ayid
JOIN classes c ON c.clid = e.clid
JOIN schools s ON s.sid = c.sid
JOIN boundaries b ON b.bid = s.bid AND b.btype = g.btype
