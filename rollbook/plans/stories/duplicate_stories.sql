-- uses: delivered_once
SELECT story_id, first(story_id) OVER (visit ORDER BY received_at, story_id) AS original_id, sid,
       count(*) OVER visit AS posts
FROM (
    SELECT story_id, sid, received_at, lower(regexp_replace(email, '^[\s\v]+|[\s\v]+$', '', 'g')) AS visitor,
           replace(regexp_replace(dateofvisit, '^[\s\v]+|[\s\v]+$', '', 'g'), '/', '-') AS visited
    FROM delivered_once
)
WHERE sid IS NOT NULL AND visitor <> '' AND visited <> ''
WINDOW visit AS (PARTITION BY sid, visitor, visited)
QUALIFY story_id <> original_id
