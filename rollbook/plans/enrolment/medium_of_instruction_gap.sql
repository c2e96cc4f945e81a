-- uses: counted_enrolments, school_scopes
WITH taught AS (
    SELECT sid, lower(regexp_replace(COLUMNS(['mt', 'moi']), '^[\s\v]+|[\s\v]+$', '', 'g'))
    FROM counted_enrolments
    JOIN schools USING (sid)
    WHERE ayid = 102
)
SELECT level, scope_id, count(*) AS students,
       count(*) FILTER (NOT list_has_any(string_split_regex(mt, ', | and '), string_split_regex(moi, ', | and ')))
           AS other_medium,
       (20000 * other_medium + count(*)) // (2 * count(*)) / 100 AS pct
FROM taught
JOIN school_scopes USING (sid)
WHERE moi IS NOT NULL AND NOT list_has_any([mt, moi], ['', 'multi lng', 'not known', 'other', 'others'])
GROUP BY level, scope_id
