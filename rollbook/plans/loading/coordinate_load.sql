-- uses: dump_statements
WITH bound AS (
    SELECT file_path, line_no, names, if(table_name = 'inst_coord', 'school', 'boundary') AS owner,
           if(table_name = 'inst_coord', ['instid', 'coord'], ['id_bndry', 'type', 'coord']) AS declared,
           try_cast(regexp_extract(literals[list_position(names, declared[1])], '^-?\d+$') AS BIGINT) AS id,
           literals[list_position(names, 'type')] AS layer,
           literals[list_position(names, 'coord')] AS coord,
           regexp_extract(coord, '^(?:SRID=\d+;)?POINT\((-?\d+(?:\.\d+)?) (-?\d+(?:\.\d+)?)\)$', ['x', 'y']) AS p,
           try_cast(p['x'] AS DOUBLE) AS lon, try_cast(p['y'] AS DOUBLE) AS lat
    FROM dump_statements
    WHERE table_name IN ('inst_coord', 'boundary_coord')
)
SELECT owner, id, layer, lon, lat
FROM bound
WHERE list_has_all(declared, names) AND list_unique(names) = len(names) AND id IS NOT NULL
  AND (owner = 'school' OR length(layer) <= 20)
  AND (coord IS NULL OR (abs(lon) <= 180 AND abs(lat) <= 90))
QUALIFY row_number() OVER (PARTITION BY owner, id ORDER BY file_path, line_no) = 1
