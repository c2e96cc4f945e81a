-- uses: participation_summary, band_summary
WITH unit AS (SELECT bid FROM boundaries WHERE btype = 3),
school AS (SELECT sid FROM schools SEMI JOIN unit USING (bid)),
gone (table_name, row_id) AS (
    SELECT 'boundaries', bid FROM unit
    UNION ALL SELECT 'schools', sid FROM school
    UNION ALL SELECT 'participation_summary', sid FROM participation_summary SEMI JOIN school USING (sid)
    UNION ALL SELECT 'band_summary', sid FROM band_summary SEMI JOIN school USING (sid)
)
SELECT *, count(*) AS deleted FROM gone GROUP BY ALL
