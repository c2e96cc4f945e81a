-- uses: dump_statements
SELECT file_path, line_no, generate_subscripts(names, 1)::INT AS pos, table_name,
       unnest(names) AS column_name, unnest(literals) AS value
FROM dump_statements
UNION ALL
SELECT file_path, line_no, 0, NULL, NULL, NULL FROM dump_statements WHERE table_name IS NULL
