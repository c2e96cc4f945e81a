-- uses: scoped_participation
SELECT level, scope_id, cohort, assid, a.pid, a.name AS assessment, start_date, sum(num)::BIGINT AS total
FROM scoped_participation
JOIN assessments a USING (assid)
GROUP BY ALL
