-- uses: filled_slots, story_ingest
SELECT story_id, slot, sid, original_file, hash_file, if(moderation = 'Y', 'Y', 'N') AS verified,
       coalesce(moderation IN ('Y', 'N'), false) AS decided,
       if(shown, '/uploaded_images/school_pics_hash/' || hash_file, NULL) AS url,
       if(shown, row_number() OVER (PARTITION BY sid, shown ORDER BY story_id, slot), NULL)::INT AS pos
FROM (SELECT *, moderation = 'Y' AND sid IS NOT NULL AS shown FROM filled_slots)
SEMI JOIN (FROM story_ingest WHERE outcome = 'accepted') USING (story_id)
