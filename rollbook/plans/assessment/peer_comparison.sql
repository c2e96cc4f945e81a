-- uses: band_progress, school_scopes
SELECT sid, cohort, assid, level, band, pid, assessment, start_date, upper(name[1]) || lower(name[2:]) AS name, pct
FROM (SELECT DISTINCT scope_id AS sid, cohort, assid FROM band_progress WHERE level IN ('school', 'preschool'))
JOIN school_scopes USING (sid)
JOIN band_progress USING (level, scope_id, cohort, assid)
