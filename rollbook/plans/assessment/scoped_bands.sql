-- uses: band_summary, school_scopes
-- The band summary repeated for each scope of its school.
SELECT b.*, s.level, s.scope_id, a.baseline
FROM band_summary b
JOIN school_scopes s USING (sid)
JOIN assessments a USING (assid)
