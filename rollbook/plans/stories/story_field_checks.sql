-- uses: delivered_once, filled_slots, story_answers
WITH typed AS (
    SELECT story_id, email, replace(regexp_replace(dateofvisit, '^[\s\v]+|[\s\v]+$', '', 'g'), '/', '-') AS visit_text,
           string_split(regexp_extract(visit_text, '^\d\d?-\d\d?-(\d\d|\d{4})$'), '-') AS part,
           part[3]::INT + CASE WHEN length(part[3]) = 4 THEN 0 WHEN part[3] < '50' THEN 2000 ELSE 1900 END AS y
    FROM delivered_once
)
SELECT story_id,
       coalesce(regexp_full_match(email, '[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,4}'), false) AS email_ok,
       coalesce(visit_text <> '', false) AS date_given,
       visit_text,
       try(make_date(nullif(y, 0), part[2]::INT, part[1]::INT)) AS visit_date,
       story_id NOT IN (
           SELECT story_id FROM filled_slots WHERE NOT regexp_matches(original_file, '(?i)\.(png|jpe?g|gif|tiff|bmp)$')
       ) AS files_ok,
       story_id NOT IN (
           SELECT story_id FROM story_answers JOIN story_questions USING (sqid)
           WHERE regexp_matches(answer, '\D')
             AND qfield IN (SELECT qfield FROM story_questions WHERE display AND qtype = 'numeric')
       ) AS numbers_ok
FROM typed
