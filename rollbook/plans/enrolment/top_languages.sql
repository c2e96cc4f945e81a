-- uses: language_counts
WITH kept AS (
    SELECT * FROM language_counts
    QUALIFY row_number() OVER (PARTITION BY sid ORDER BY students DESC, language) <= 4
        AND language NOT IN ('Other', 'Others')
), slices AS (
    SELECT sid, language, students FROM kept
    UNION ALL
    SELECT sid, 'Others', sum(if(k.students IS NULL, c.students, 0))::BIGINT
    FROM language_counts c
    LEFT JOIN kept k USING (sid, language)
    GROUP BY sid
)
SELECT *, row_number() OVER (PARTITION BY sid ORDER BY students DESC, language)::INT AS pos
FROM slices
