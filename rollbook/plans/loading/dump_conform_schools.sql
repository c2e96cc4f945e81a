-- uses: dump_statements
SELECT file_path, line_no,
       try_cast(regexp_extract(literals[list_position(names, 'id')], '^-?\d+$') AS BIGINT) AS sid,
       try_cast(regexp_extract(literals[list_position(names, 'aid')], '^-?\d+$') AS BIGINT) AS aid,
       try_cast(regexp_extract(literals[list_position(names, 'bid')], '^-?\d+$') AS BIGINT) AS bid,
       literals[list_position(names, 'dise_code')] AS dise_code,
       literals[list_position(names, 'name')] AS name,
       literals[list_position(names, 'cat')] AS cat,
       if('sex' IN names, literals[list_position(names, 'sex')], 'Co-ed') AS sex,
       if('moi' IN names, literals[list_position(names, 'moi')], 'English') AS moi,
       if('mgmt' IN names, literals[list_position(names, 'mgmt')], 'Department of Education') AS mgmt,
       try_cast(regexp_extract(literals[list_position(names, 'status')], '^-?\d+$') AS INT) AS status
FROM dump_statements
WHERE table_name = 'tb_school'
