-- uses: baseline_cohort, baseline_bands, baseline_by_gender, baseline_by_language, peer_comparison
WITH entry (level, scope_id, pid, section, cohort, item, band, pct) AS (
    SELECT level, scope_id, pid, 'baseline', cohort, 'all', band, pct FROM baseline_bands
    UNION ALL
    SELECT level, scope_id, pid, 'gender', cohort, gender, band, pct FROM baseline_by_gender
    UNION ALL
    SELECT level, scope_id, pid, 'language', cohort, language, band, pct FROM baseline_by_language
    UNION ALL
    SELECT level, scope_id, pid, 'progress', cohort, assid::VARCHAR, band, pct FROM band_progress
    UNION ALL
    SELECT s.level, sid, pid, 'comparison', cohort, assid || '/' || c.level, band, pct
    FROM peer_comparison c JOIN school_scopes s USING (sid) WHERE depth = 4
)
SELECT entry.*, upper(s.name[1]) || lower(s.name[2:]) AS name, g.name AS programme,
       coalesce(all_boys, 0) AS boys, coalesce(all_girls, 0) AS girls
FROM entry
JOIN (SELECT DISTINCT level, scope_id, name FROM school_scopes) s USING (level, scope_id)
JOIN programmes g USING (pid)
LEFT JOIN (SELECT DISTINCT level, scope_id, pid, all_boys, all_girls FROM baseline_cohort) USING (level, scope_id, pid)
