-- uses: filled_slots
SELECT (SELECT count(DISTINCT story_id) FROM stories) AS stories, count(*) AS images FROM filled_slots
