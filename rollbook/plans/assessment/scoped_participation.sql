-- uses: participation_summary, school_scopes
-- The participation summary repeated for each scope of its school.
SELECT p.*, s.depth, s.level, s.scope_id, s.name, a.baseline
FROM participation_summary p
JOIN school_scopes s USING (sid)
JOIN assessments a USING (assid)
