-- uses: counted_enrolments, stored_paths, school_scopes
WITH birth AS (
    SELECT sid, btype, cohort,
           dob IN ('0001-01-01', '1753-01-01', '1899-12-30', '1900-01-01', '1970-01-01', '9999-12-31') AS stand_in,
           if(stand_in, NULL, year(dob)) AS born
    FROM counted_enrolments
    JOIN stored_paths USING (sid)
    WHERE ayid = 102
), norm AS (
    SELECT btype, cohort, born AS usual
    FROM birth
    WHERE born IS NOT NULL
    GROUP BY btype, cohort, born
    QUALIFY row_number() OVER (PARTITION BY btype, cohort ORDER BY count(*) DESC, born DESC) = 1
)
SELECT level, scope_id, cohort, count(*) AS students, count(born) AS dated, count(*) FILTER (stand_in) AS placeholder,
       count(*) - count(stand_in) AS undated, count(*) FILTER (born <= usual - 2) AS over_age,
       (20000 * over_age + dated) // nullif(2 * dated, 0) / 100 AS pct
FROM birth
LEFT JOIN norm USING (btype, cohort)
JOIN school_scopes USING (sid)
WHERE depth < 4
GROUP BY level, scope_id, cohort
