-- Every dump line that is not blank or a comment; the last three columns are null for a malformed one.
WITH line AS (
    SELECT file_path, generate_subscripts(parts, 1)::INT AS line_no,
           regexp_replace(unnest(parts), '^[\s\v]+|[\s\v]+$', '', 'g') AS text
    FROM (SELECT file_path, string_split(body, chr(10)) AS parts FROM site_files WHERE starts_with(file_path, 'load/'))
), cut AS (
    SELECT file_path, line_no,
           regexp_extract(text, '(?is)^INSERT +INTO +(\w+) *\(( *\w+ *(?:, *\w+ *)*)\) *VALUES *\((.*)\) *;$',
                          ['target', 'names', 'items']) AS part
    FROM line
    WHERE text <> '' AND NOT starts_with(text, '--')
), listed AS (
    SELECT file_path, line_no, part, regexp_extract_all(part.names, '\w+') AS names,
           regexp_extract_all(part.items || ',',
               $$(?i) *(?:-?\d+(?:\.\d+)?|NULL|'(?:[^']|'')*'|GeomFromText *\( *'(?:[^']|'')*' *\)) *,$$) AS items
    FROM cut
), judged AS (
    SELECT *, array_to_string(items, '') = part.items || ',' AND len(items) = len(names) AS sound FROM listed
)
SELECT file_path, line_no, if(sound, part.target, NULL) AS table_name, if(sound, names, NULL) AS names,
       if(sound, [CASE WHEN contains(item, '''') THEN replace(regexp_extract(item, $$(?s)'(.*)'$$, 1), '''''', '''')
                       ELSE nullif(regexp_extract(item, '[-0-9.]+'), '') END FOR item IN items], NULL) AS literals
FROM judged
