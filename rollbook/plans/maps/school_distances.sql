-- uses: map_points
-- The distance from every point to every school, by brute force.
SELECT a.owner, a.id, b.id AS sid,
       12742 * asin(least(1, sqrt(sin(radians(b.lat - a.lat) / 2) ^ 2
           + cos(radians(a.lat)) * cos(radians(b.lat)) * sin(radians(b.lon - a.lon) / 2) ^ 2))) AS km
FROM map_points a
JOIN map_points b ON b.owner = 'school'
