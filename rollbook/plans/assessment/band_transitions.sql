-- uses: class_participants, student_bands, final_assessments, school_scopes
WITH move AS (
    SELECT level, scope_id, a.pid, a.assid, b.band AS baseline_band, f.band AS final_band, count(*) AS students
    FROM (SELECT DISTINCT stuid, sid, assid, pid FROM class_participants SEMI JOIN final_assessments USING (assid)) p
    JOIN student_bands f ON f.stuid = p.stuid AND f.assid = p.assid
    JOIN assessments a ON a.pid = p.pid AND a.baseline
    JOIN student_bands b ON b.stuid = p.stuid AND b.assid = a.assid
    JOIN school_scopes s ON s.sid = p.sid AND s.depth < 4
    GROUP BY ALL
), totalled AS (
    SELECT *, (sum(students) OVER (PARTITION BY level, scope_id, assid, baseline_band))::BIGINT AS total FROM move
)
SELECT *, (20000 * students + total) // (2 * total) / 100 AS pct FROM totalled
