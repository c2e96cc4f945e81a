-- uses: delivered_once
-- Every piece of the packed answers, with a null sqid if it is malformed or unknown.
SELECT story_id, sid, place, parts[2] AS answer,
       (SELECT max(sqid) FROM story_questions WHERE NOT display AND qfield = parts[1] AND len(parts) > 1) AS sqid
FROM (
    SELECT story_id, sid, generate_subscripts(string_split(chkboxes, ','), 1) AS place,
           string_split(unnest(string_split(chkboxes, ',')), '|') AS parts
    FROM delivered_once
    WHERE chkboxes <> ''
)
