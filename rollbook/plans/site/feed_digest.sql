WITH feed AS (
    SELECT file_path, if(json_valid(body), body, '{}')::JSON -> '$.entry' AS entries
    FROM site_files
    WHERE starts_with(file_path, 'feeds/')
), item AS (
    SELECT file_path, pos, entries -> (pos - 1) AS entry
    FROM (SELECT *, unnest([1, 2]) AS pos FROM feed)
    WHERE json_type(entries) = 'ARRAY' AND pos <= json_array_length(entries)
)
SELECT file_path, pos,
       try_cast(regexp_extract(entry ->> '$.published."$t"', '^\d{4}-\d\d-\d\d') AS DATE) AS published,
       entry ->> '$.title."$t"' AS title,
       [link ->> 'href' FOR link IN json_extract(entry, '$.link[*]') IF (link ->> 'rel') = 'alternate'][1] AS link,
       left(regexp_replace(entry ->> '$.content."$t"', '<[^\s\v][^>]*>', '', 'g'), 100) AS snippet
FROM item
