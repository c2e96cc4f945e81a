-- uses: dump_parse, value_lists
WITH declared (table_name, column_name, type, required, longest, list) AS (
    VALUES ('tb_boundary', 'id', 'bigint', true, NULL, NULL),
           ('tb_boundary', 'parent', 'bigint', false, NULL, NULL),
           ('tb_boundary', 'name', 'string', true, 300, NULL),
           ('tb_boundary', 'hid', 'int', true, NULL, 'level'),
           ('tb_boundary', 'type', 'int', true, NULL, 'hierarchy'),
           ('tb_address', 'id', 'bigint', true, NULL, NULL),
           ('tb_address', 'pincode', 'string', false, 20, NULL),
           ('tb_address', 'address', 'string', false, 1000, NULL),
           ('tb_address', 'area', 'string', false, 1000, NULL),
           ('tb_address', 'landmark', 'string', false, 1000, NULL),
           ('tb_address', 'instidentification', 'string', false, 1000, NULL),
           ('tb_address', 'instidentification2', 'string', false, 1000, NULL),
           ('tb_address', 'bus', 'string', false, 1000, NULL),
           ('tb_school', 'id', 'bigint', true, NULL, NULL),
           ('tb_school', 'aid', 'bigint', true, NULL, NULL),
           ('tb_school', 'bid', 'bigint', true, NULL, NULL),
           ('tb_school', 'status', 'int', true, NULL, NULL),
           ('tb_school', 'dise_code', 'string', false, 14, NULL),
           ('tb_school', 'name', 'string', true, 300, NULL),
           ('tb_school', 'cat', 'string', false, NULL, 'category'),
           ('tb_school', 'sex', 'string', false, NULL, 'intake'),
           ('tb_school', 'moi', 'string', false, NULL, 'language'),
           ('tb_school', 'mgmt', 'string', false, NULL, 'management')
), cell AS (
    SELECT *, CASE type WHEN 'bigint' THEN try_cast(regexp_extract(value, '^-?\d+$') AS BIGINT)::VARCHAR
                        WHEN 'int' THEN try_cast(regexp_extract(value, '^-?\d+$') AS INT)::VARCHAR
                        ELSE value END AS typed
    FROM dump_parse
    LEFT JOIN declared USING (table_name, column_name)
    LEFT JOIN value_lists USING (list)
    WHERE regexp_matches(file_path, '/tb_(boundary|address|school)\.sql$')
), line AS (
    SELECT file_path, line_no, table_name,
           max(typed) FILTER (column_name = 'id' AND type = 'bigint')::BIGINT AS id,
           max(typed) FILTER (column_name = 'aid' AND type = 'bigint')::BIGINT AS aid,
           max(typed) FILTER (column_name = 'bid' AND type = 'bigint')::BIGINT AS bid,
           CASE WHEN count(DISTINCT column_name) FILTER (type IS NOT NULL) < count(*) THEN 'syntax'
                WHEN count(typed) FILTER (required)
                     < (SELECT count(*) FROM declared d WHERE d.table_name = cell.table_name AND d.required)
                  OR count(typed) < count(value)
                  OR bool_or(length(typed) > longest OR NOT list_contains(allowed, typed)) THEN 'value' END AS fault
    FROM cell
    GROUP BY file_path, line_no, table_name
), attached AS (
    SELECT * REPLACE (coalesce(fault, CASE WHEN table_name = 'tb_school' AND NOT (
               aid IN (SELECT id FROM line WHERE table_name = 'tb_address' AND fault IS NULL)
               AND bid IN (SELECT id FROM line WHERE table_name = 'tb_boundary' AND fault IS NULL)
           ) THEN 'reference' END) AS fault)
    FROM line
)
SELECT file_path, line_no,
       if(fault IN ('syntax', 'value'), NULL, a.table_name) AS table_name,
       if(fault IN ('syntax', 'value'), NULL, id) AS row_id,
       coalesce(fault, if(row_number() OVER (PARTITION BY a.table_name, id, fault ORDER BY file_path, line_no) = 1,
                          'loaded', 'duplicate')) AS outcome
FROM attached a
