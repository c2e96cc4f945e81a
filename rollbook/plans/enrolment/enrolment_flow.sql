-- uses: counted_enrolments
WITH fate AS (
    SELECT a.ayid, a.sid, a.stuid,
           min(CASE WHEN b.sid = a.sid AND b.cohort = a.cohort THEN 1
                    WHEN b.sid = a.sid THEN 2
                    WHEN b.sid IS NOT NULL THEN 3
                    ELSE 4 END) AS outcome
    FROM counted_enrolments a
    LEFT JOIN counted_enrolments b ON b.stuid = a.stuid AND b.ayid = a.ayid + 1
    WHERE a.ayid + 1 IN (SELECT ayid FROM counted_enrolments)
    GROUP BY ALL
)
SELECT ayid, sid, count(*) AS students,
       count(*) FILTER (outcome = 1) AS repeated, count(*) FILTER (outcome = 2) AS advanced,
       count(*) FILTER (outcome = 3) AS moved, count(*) FILTER (outcome = 4) AS departed
FROM fate
GROUP BY ALL
