WITH judged AS (
    SELECT q.assid, v.stuid,
           CASE WHEN count(g.pid) = 0 THEN 'no_programme'
                WHEN count(p.stuid) = 0 THEN 'no_student'
                WHEN count(e.stuid) = 0 THEN 'not_enrolled'
                WHEN count(b.bid) = 0 THEN 'no_school'
                WHEN NOT bool_or(b.btype = g.btype) THEN 'wrong_type'
                ELSE 'counted' END AS outcome
    FROM evaluations v
    JOIN questions q ON q.qid = v.qid AND q.assid IS NOT NULL
    LEFT JOIN assessments a ON a.assid = q.assid
    LEFT JOIN programmes g ON g.pid = a.pid
    LEFT JOIN students p ON p.stuid = v.stuid
    LEFT JOIN enrolments e ON e.stuid = v.stuid AND e.ayid = g.ayid
    LEFT JOIN classes c ON c.clid = e.clid
    LEFT JOIN schools s ON s.sid = c.sid
    LEFT JOIN boundaries b ON b.bid = s.bid
    GROUP BY q.assid, v.stuid
)
SELECT assid, outcome, count(*) AS students FROM judged GROUP BY ALL
