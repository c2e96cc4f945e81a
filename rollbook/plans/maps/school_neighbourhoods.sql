-- uses: walkable_pairs
WITH RECURSIVE reachable AS (
    SELECT sid, other FROM walkable_pairs
    UNION
    SELECT r.sid, w.other FROM reachable r JOIN walkable_pairs w ON w.sid = r.other
)
SELECT r.sid, min(other) AS group_id, count(*) AS schools, count(DISTINCT bid) AS boundaries
FROM reachable r
JOIN schools s ON s.sid = other
GROUP BY r.sid
