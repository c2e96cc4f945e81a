-- uses: value_lists
WITH rules (table_name, column_name, required, longest, list) AS (
    VALUES ('boundaries', 'bid', true, NULL, NULL), ('boundaries', 'name', true, 300, NULL),
           ('boundaries', 'hid', true, NULL, 'level'), ('boundaries', 'btype', true, NULL, 'hierarchy'),
           ('schools', 'sid', true, NULL, NULL), ('schools', 'bid', true, NULL, NULL),
           ('schools', 'status', true, NULL, NULL), ('schools', 'name', true, 300, NULL),
           ('schools', 'dise_code', false, 14, NULL), ('schools', 'pincode', false, 20, NULL),
           ('schools', 'cat', false, NULL, 'category'), ('schools', 'sex', false, NULL, 'intake'),
           ('schools', 'moi', false, NULL, 'language'), ('schools', 'mgmt', false, NULL, 'management'),
           ('schools', 'address', false, 1000, NULL), ('schools', 'area', false, 1000, NULL),
           ('schools', 'landmark', false, 1000, NULL), ('schools', 'bus', false, 1000, NULL),
           ('schools', 'instidentification', false, 1000, NULL), ('schools', 'instidentification2', false, 1000, NULL),
           ('students', 'stuid', true, NULL, NULL), ('students', 'cid', true, NULL, NULL),
           ('students', 'status', true, NULL, NULL), ('students', 'name', false, 300, NULL),
           ('students', 'otherstudentid', false, 100, NULL), ('students', 'sex', true, NULL, 'sex'),
           ('students', 'mt', false, NULL, 'language'),
           ('stories', 'story_id', true, NULL, NULL), ('stories', 'received_at', true, NULL, NULL),
           ('stories', 'name', false, 100, NULL), ('stories', 'email', false, 100, NULL),
           ('stories', 'telephone', false, 50, NULL), ('stories', 'dateofvisit', false, 50, NULL),
           ('stories', 'comments', false, 500, NULL)
), record AS (
    SELECT 'boundaries' AS table_name, 'bid' AS key_name, bid AS row_id, COLUMNS(*)::VARCHAR FROM boundaries
    UNION ALL BY NAME
    SELECT 'schools' AS table_name, 'sid' AS key_name, sid AS row_id, COLUMNS(*)::VARCHAR FROM schools
    UNION ALL BY NAME
    SELECT 'students' AS table_name, 'stuid' AS key_name, stuid AS row_id, COLUMNS(*)::VARCHAR FROM students
    UNION ALL BY NAME
    SELECT 'stories' AS table_name, 'story_id' AS key_name, story_id AS row_id, COLUMNS(* EXCLUDE files)::VARCHAR
    FROM stories
), cell AS (
    FROM record UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (table_name, key_name, row_id))))
), finding AS (
    SELECT table_name, row_id, column_name,
           CASE WHEN value IS NULL AND required THEN 'null'
                WHEN length(value) > longest THEN 'length'
                WHEN NOT list_contains(allowed, value) THEN 'enum' END AS rule
    FROM cell
    JOIN rules USING (table_name, column_name)
    LEFT JOIN value_lists USING (list)
)
SELECT * FROM finding WHERE rule IS NOT NULL
UNION
SELECT table_name, row_id, key_name, 'duplicate' FROM record GROUP BY ALL HAVING count(row_id) > 1
