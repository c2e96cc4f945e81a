-- uses: school_card
SELECT kind, coalesce(upper(nullif(regexp_replace(seat, '^[\s\v]+|[\s\v]+$', '', 'g'), '')), 'Not available')
           AS constituency,
       count(*) AS schools, count(*) FILTER (status = 0) AS closed,
       sum(boys)::BIGINT AS boys, sum(girls)::BIGINT AS girls, sum(stories)::BIGINT AS stories
FROM (
    SELECT sid, status, 'mla' AS kind, mla.constituency AS seat FROM schools
    UNION ALL
    SELECT sid, status, 'mp', mp.constituency FROM schools
)
JOIN school_card USING (sid)
GROUP BY ALL
