-- uses: enrolment_summary
WITH spelt AS (
    SELECT sid, num,
           regexp_extract_all(regexp_replace(mt, '^[\s\v]+|[\s\v]+$', '', 'g'), '[\pL\pN]+|[^\pL\pN]+') AS runs
    FROM enrolment_summary
    WHERE ayid = 102
), labelled AS (
    SELECT sid, num, coalesce(array_to_string([upper(r[1]) || lower(r[2:]) FOR r IN runs], ''), '') AS language
    FROM spelt
)
SELECT sid, language, sum(num)::BIGINT AS students
FROM labelled
GROUP BY ALL
