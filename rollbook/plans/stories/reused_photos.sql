-- uses: filled_slots
SELECT hash_file, count(*) AS uploads, count(DISTINCT story_id) AS stories, count(DISTINCT sid) AS schools, bytes,
       first(story_id ORDER BY received_at, story_id) AS first_story_id
FROM filled_slots
WHERE bytes > 0
GROUP BY hash_file, bytes
HAVING count(DISTINCT story_id) > 1
