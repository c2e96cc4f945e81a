-- The stories without redeliveries.
SELECT DISTINCT ON (story_id) * FROM stories
