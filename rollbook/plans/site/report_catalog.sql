WITH folder (prefix, language) AS (
    VALUES ('reports/English/', 'English'), ('reports/Kannada/', 'Kannada'), ('rawdata/', NULL)
), file AS (
    SELECT file_path, file_path[length(prefix) + 1:] AS name, language,
           if(language IS NULL, 'raw', if(contains(name, 'MP_'), 'mp', 'mla')) AS kind
    FROM site_files
    JOIN folder ON starts_with(file_path, prefix)
)
SELECT *, row_number() OVER (PARTITION BY language, kind ORDER BY name)::INT AS pos
FROM file
WHERE name <> '' AND NOT contains(name, '/') AND (kind = 'raw' OR NOT contains(name, '.zip'))
