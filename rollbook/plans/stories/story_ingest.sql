-- uses: delivered_once, packed_pieces, story_answers, filled_slots
WITH cleaned AS (
    SELECT story_id, sid,
           regexp_replace(nullif(name, ''), '^[\t\r\n]+|[\t\r\n]+$', '', 'g') AS name,
           regexp_replace(nullif(email, ''), '^[\t\r\n]+|[\t\r\n]+$', '', 'g') AS email,
           regexp_replace(nullif(telephone, ''), '^[\t\r\n]+|[\t\r\n]+$', '', 'g') AS telephone,
           regexp_replace(nullif(dateofvisit, ''), '^[\t\r\n]+|[\t\r\n]+$', '', 'g') AS dateofvisit,
           regexp_replace(nullif(replace(comments[:500], chr(10), ' '), ''), '^[\t\r]+|[\t\r]+$', '', 'g') AS comments
    FROM delivered_once
), judged AS (
    SELECT *,
           CASE WHEN NOT regexp_full_match(coalesce(email, ''), '[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,4}')
                     THEN 'email'
                WHEN regexp_full_match(coalesce(dateofvisit, ''), '[\s\v]*') THEN 'date'
                WHEN story_id IN (SELECT story_id FROM packed_pieces WHERE sqid IS NULL) THEN 'answers'
                WHEN greatest(length(name), length(email)) > 100
                  OR greatest(length(telephone), length(dateofvisit)) > 50 THEN 'length'
                ELSE 'accepted' END AS outcome
    FROM cleaned
)
SELECT *,
       (SELECT count(*) FROM story_answers a WHERE a.story_id = j.story_id AND outcome = 'accepted') AS answers,
       (SELECT count(*) FROM filled_slots p WHERE p.story_id = j.story_id AND outcome = 'accepted') AS photos
FROM judged j
