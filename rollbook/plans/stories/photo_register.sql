-- uses: filled_slots
SELECT story_id, slot, sid, original_file, hash_file, 'N' AS verified FROM filled_slots
