-- uses: directory_load, dump_statements, dump_conform_schools, coordinate_load
WITH loaded AS (
    SELECT file_path, line_no, s.table_name, row_id, names, literals
    FROM dump_statements s
    JOIN directory_load USING (file_path, line_no)
    WHERE outcome = 'loaded'
), owners AS (
    SELECT 'boundary' AS kind, row_id AS id, try_cast(literals[list_position(names, 'parent')] AS BIGINT) AS parent,
           literals[list_position(names, 'name')] AS name,
           try_cast(literals[list_position(names, 'hid')] AS INT) AS hid,
           try_cast(literals[list_position(names, 'type')] AS INT) AS btype
    FROM loaded
    WHERE table_name = 'tb_boundary'
    UNION ALL BY NAME
    SELECT 'school' AS kind, sid AS id, bid AS parent, name, dise_code, cat, sex, moi, mgmt, status, names, literals
    FROM (FROM dump_conform_schools SEMI JOIN loaded USING (file_path, line_no))
    JOIN loaded ON table_name = 'tb_address' AND row_id = aid
)
SELECT kind, o.id, parent, name, hid, btype, layer AS coord_type, dise_code, cat, sex, moi, mgmt, status,
       literals[list_position(names, 'address')] AS address,
       literals[list_position(names, 'area')] AS area,
       literals[list_position(names, 'pincode')] AS pincode,
       literals[list_position(names, 'landmark')] AS landmark,
       literals[list_position(names, 'instidentification')] AS instidentification,
       literals[list_position(names, 'bus')] AS bus,
       literals[list_position(names, 'instidentification2')] AS instidentification2,
       lon, lat
FROM owners o
LEFT JOIN coordinate_load c ON c.owner = kind AND c.id = o.id
