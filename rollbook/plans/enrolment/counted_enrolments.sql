-- Active enrolment rows whose student, class and school exist.
SELECT e.ayid, e.stuid, p.cid, p.dob, p.sex, coalesce(p.mt, 'Not known') AS mt, e.clid,
       regexp_replace(c.name, '^[\s\v]+|[\s\v]+$', '', 'g') AS cohort, s.sid, s.name, s.bid
FROM enrolments e
JOIN students p ON p.stuid = e.stuid
JOIN classes c ON c.clid = e.clid
JOIN schools s ON s.sid = c.sid
WHERE e.status = 1
