-- uses: map_points
WITH member AS (
    SELECT sid, s.bid, lon, lat, [s.bid, p.bid, g.bid][height] AS unit, min(height) AS height
    FROM schools s
    JOIN map_points ON owner = 'school' AND id = sid
    LEFT JOIN boundaries b ON b.bid = s.bid
    LEFT JOIN boundaries p ON p.bid = b.parent
    LEFT JOIN boundaries g ON g.bid = p.parent
    CROSS JOIN range(1, 4) AS heights (height)
    GROUP BY ALL
), middle AS (
    SELECT unit, count(*) AS peers, median(cos(radians(lat)) * cos(radians(lon))) AS a,
           median(cos(radians(lat)) * sin(radians(lon))) AS b, median(sin(radians(lat))) AS c
    FROM member
    WHERE lon <> 0 OR lat <> 0
    GROUP BY unit
), placed AS (
    SELECT sid, bid, lon, lat, atan2(b, a) AS x, atan2(c, sqrt(a * a + b * b)) AS y
    FROM member
    LEFT JOIN middle USING (unit)
    QUALIFY row_number() OVER (PARTITION BY sid ORDER BY least(coalesce(peers, 0), 3) DESC, height) = 1
), measured AS (
    SELECT *, [12742 * asin(sqrt(least(1, abs(sin((p[2] - y) / 2) ^ 2 + cos(p[2]) * cos(y) * sin((p[1] - x) / 2) ^ 2))))
               FOR p IN [[radians(lon), radians(lat)], [radians(lat), radians(lon)]] IF x IS NOT NULL] AS distances
    FROM placed
)
SELECT sid, bid, lon, lat, distances[1] AS km,
       CASE WHEN lon = 0 AND lat = 0 THEN 'zero' WHEN distances[2] <= 50 THEN 'swapped' ELSE 'far' END AS cause
FROM measured
WHERE distances[1] > 50 OR (lon = 0 AND lat = 0)
