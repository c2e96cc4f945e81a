-- uses: scoped_participation, enrolment_summary, school_scopes
WITH took_part AS (
    SELECT level, scope_id, assid, ayid, btype, count(DISTINCT sid) AS schools_assessed, sum(num)::BIGINT AS assessed
    FROM scoped_participation
    JOIN programmes USING (pid)
    WHERE depth < 4
    GROUP BY ALL
), on_roll AS (
    SELECT level, scope_id, ayid, btype, count(DISTINCT sid) AS schools, sum(num)::BIGINT AS students
    FROM enrolment_summary
    JOIN boundaries USING (bid)
    JOIN school_scopes USING (sid)
    GROUP BY ALL
)
SELECT level, scope_id, assid, coalesce(schools, 0) AS schools_enrolled, schools_assessed,
       coalesce(students, 0) AS enrolled, assessed, (20000 * assessed + students) // (2 * students) / 100 AS pct
FROM took_part
LEFT JOIN on_roll USING (level, scope_id, ayid, btype)
