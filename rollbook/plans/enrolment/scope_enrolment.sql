-- uses: counted_enrolments, school_scopes
SELECT ayid, level, scope_id, s.name, count(DISTINCT sid) AS schools,
       count(*) FILTER (sex = 'male') AS boys,
       count(*) FILTER (sex = 'female') AS girls,
       count(*) FILTER (sex IN ('male', 'female')) AS students
FROM counted_enrolments
JOIN school_scopes s USING (sid)
GROUP BY ALL
