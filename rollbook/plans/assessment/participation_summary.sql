-- uses: class_participants
SELECT sid, assid, clid, sex, mt, pid, cohort, count(*) AS num
FROM class_participants
GROUP BY ALL
