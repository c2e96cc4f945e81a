-- uses: map_points
WITH layer (coord_type, min_zoom, max_zoom) AS (
    VALUES ('District', 0, 7), ('Block', 8, 8), ('Cluster', 9, 10),
           ('PreSchoolDistrict', 0, 7), ('Project', 8, 8), ('Circle', 9, 10)
)
SELECT lower(coord_type) AS level, id,
       coalesce(array_to_string(
           [upper(r[1]) || lower(r[2:]) FOR r IN regexp_extract_all(name, '[\pL\pN]+|[^\pL\pN]+')], ''), '') AS name,
       lon, lat, min_zoom, max_zoom
FROM boundaries
JOIN layer USING (coord_type)
JOIN map_points ON owner = 'boundary' AND id = bid
UNION ALL
SELECT ['school', 'preschool'][btype], id, upper(s.name), lon, lat, 11, NULL
FROM schools s
JOIN boundaries USING (bid)
JOIN map_points ON owner = 'school' AND id = sid
WHERE btype IN (1, 2)
UNION ALL
SELECT DISTINCT 'village', 0, area, NULL::DOUBLE, NULL::DOUBLE, NULL::INT, NULL::INT FROM schools
