-- uses: delivered_once
WITH story AS (
    SELECT sid, story_id,
           replace(regexp_replace(nullif(dateofvisit, ''), '^[\s\v]+|[\s\v]+$', '', 'g'), '/', '-') AS visited,
           regexp_replace(nullif(comments, ''), '^[\s\v]+|[\s\v]+$', '', 'g') AS remark
    FROM delivered_once
    WHERE sid IS NOT NULL
), item (sid, kind, value, story_id) AS (
    SELECT sid, 'date', visited, min(story_id) FROM story WHERE visited IS NOT NULL GROUP BY sid, visited
    UNION ALL
    SELECT sid, 'comment', remark, story_id FROM story WHERE remark IS NOT NULL
)
SELECT sid, kind, row_number() OVER (PARTITION BY sid, kind ORDER BY story_id)::INT AS pos, value, visits
FROM item
JOIN (SELECT sid, count(visited) AS visits FROM story GROUP BY sid) USING (sid)
