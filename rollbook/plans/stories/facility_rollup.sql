-- uses: facility_consensus, school_scopes, school_card
SELECT level, scope_id, qtext, count(*) AS schools_reported, count(*) FILTER (verdict = 'Yes') AS schools_yes,
       (20000 * schools_yes + schools_reported) // (2 * schools_reported) / 100 AS pct,
       sum(if(verdict = 'Yes', 0, students))::BIGINT AS students_lacking
FROM facility_consensus
JOIN school_scopes USING (sid)
JOIN school_card USING (sid)
WHERE depth < 4 AND qtext IS NOT NULL
GROUP BY level, scope_id, qtext
