-- uses: map_points, school_scopes
SELECT level, scope_id, count(*) AS schools, count(id) AS located,
       (20000 * count(id) + count(*)) // (2 * count(*)) / 100 AS pct,
       median(p.lon) AS lon, median(p.lat) AS lat,
       min(p.lon) AS west, max(p.lon) AS east, min(p.lat) AS south, max(p.lat) AS north
FROM school_scopes
LEFT JOIN map_points p ON owner = 'school' AND id = sid
WHERE depth < 4
GROUP BY level, scope_id
