-- uses: counted_enrolments, school_scopes
-- The true counts that approx_children_reached estimates.
SELECT level, scope_id, count(*) AS enrolments, count(DISTINCT cid) AS children,
       count(DISTINCT cid) FILTER (stuid IN (SELECT stuid FROM evaluations)) AS evaluated
FROM counted_enrolments
JOIN school_scopes USING (sid)
GROUP BY ALL
