-- uses: score_pairs, school_scopes
SELECT level, scope_id, pid, count(*) AS pairs, avg(earlier) AS mean_before, avg(later) AS mean_after,
       count(*) FILTER (improved) AS improved
FROM score_pairs
JOIN school_scopes USING (sid)
GROUP BY level, scope_id, pid
