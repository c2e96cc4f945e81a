-- uses: filled_slots
SELECT story_id, slot, sid, '/uploaded_images/school_pics_hash/' || hash_file AS url,
       row_number() OVER (PARTITION BY sid ORDER BY story_id, slot)::INT AS pos
FROM filled_slots
WHERE moderation = 'Y' AND sid IS NOT NULL
