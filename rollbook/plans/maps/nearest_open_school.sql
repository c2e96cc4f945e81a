-- uses: school_distances, map_points
WITH school AS (
    SELECT sid, status, btype FROM schools JOIN boundaries USING (bid) JOIN map_points ON owner = 'school' AND id = sid
), best AS (
    SELECT shut.sid, d.sid AS nearest_sid, km
    FROM school shut
    JOIN school_distances d ON d.owner = 'school' AND d.id = shut.sid
    JOIN school other ON other.sid = d.sid AND other.status <> 0 AND other.btype = shut.btype
    WHERE shut.status = 0
    QUALIFY row_number() OVER (PARTITION BY shut.sid ORDER BY km, d.sid) = 1
)
SELECT sid, nearest_sid, km FROM school LEFT JOIN best USING (sid) WHERE status = 0
