-- uses: scoped_participation
WITH per_cohort AS (
    SELECT level, scope_id, pid, cohort, upper(name[1]) || lower(name[2:]) AS name,
           sum(if(sex = 'male', num, 0))::BIGINT AS boys, sum(if(sex = 'female', num, 0))::BIGINT AS girls,
           sum(num)::BIGINT AS total
    FROM scoped_participation
    WHERE baseline
    GROUP BY ALL
)
SELECT *, (sum(boys) OVER programme)::BIGINT AS all_boys, (sum(girls) OVER programme)::BIGINT AS all_girls
FROM per_cohort
WINDOW programme AS (PARTITION BY level, scope_id, pid)
