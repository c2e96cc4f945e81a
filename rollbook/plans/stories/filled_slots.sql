-- uses: delivered_once
-- The named uploads among each story's first five.
SELECT story_id, slot::INT AS slot, sid, received_at, files[slot].name AS original_file,
       md5(coalesce(files[slot].content, ''::BLOB)) || '.jpg' AS hash_file,
       octet_length(files[slot].content) AS bytes, files[slot].verified AS moderation
FROM (SELECT *, generate_subscripts(files, 1) AS slot FROM delivered_once)
WHERE slot <= 5 AND files[slot].name <> ''
