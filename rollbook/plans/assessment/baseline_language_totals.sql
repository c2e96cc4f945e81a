-- uses: scoped_participation
SELECT level, scope_id, pid, cohort, upper(mt[1]) || lower(mt[2:]) AS language, sum(num)::BIGINT AS total
FROM scoped_participation
WHERE baseline
GROUP BY ALL
