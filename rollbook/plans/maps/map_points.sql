-- The usable point of each school and boundary.
SELECT owner, id, try_cast(p.x AS DOUBLE) AS lon, try_cast(p.y AS DOUBLE) AS lat
FROM (
    SELECT *, regexp_extract(coord, '^(?:SRID=\d+;)?POINT\((-?\d+(?:\.\d+)?) (-?\d+(?:\.\d+)?)\)$', ['x', 'y']) AS p
    FROM (SELECT 'school' AS owner, sid AS id, coord FROM schools
          UNION ALL SELECT 'boundary', bid, coord FROM boundaries)
)
WHERE abs(lon) <= 180 AND abs(lat) <= 90
