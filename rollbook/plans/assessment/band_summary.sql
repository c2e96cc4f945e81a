-- uses: class_participants, student_bands
SELECT sid, assid, clid, sex, mt, band, pid, cohort, count(*) AS num
FROM class_participants
JOIN student_bands USING (stuid, assid)
GROUP BY ALL
