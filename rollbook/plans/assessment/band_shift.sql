-- uses: baseline_bands, band_progress, final_assessments
WITH ending AS (
    SELECT * FROM band_progress SEMI JOIN final_assessments USING (assid)
), either AS (
    SELECT level, scope_id, pid, cohort, band, coalesce(b.pct, 0) AS baseline_pct, coalesce(e.pct, 0) AS final_pct
    FROM baseline_bands b
    FULL JOIN ending e USING (level, scope_id, pid, cohort, band)
)
SELECT *, round(final_pct - baseline_pct, 2) AS shift
FROM either
SEMI JOIN baseline_bands USING (level, scope_id, pid, cohort)
SEMI JOIN ending USING (level, scope_id, pid, cohort)
