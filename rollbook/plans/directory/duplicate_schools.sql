WITH bare AS (
    SELECT sid, bid, nullif(regexp_replace(lower(COLUMNS(['dise_code', 'name', 'area'])), '[^\pL\pM\pN]', '', 'g'), '')
    FROM schools
), alike (sid, evidence, other) AS (
    SELECT a.sid, 'code', b.sid FROM bare a JOIN bare b USING (dise_code)
    UNION ALL
    SELECT a.sid, 'name', b.sid FROM bare a JOIN bare b USING (name, area, bid)
)
SELECT sid, evidence, min(other) AS first_sid, count(*) AS schools
FROM alike
GROUP BY sid, evidence
HAVING min(other) < sid
