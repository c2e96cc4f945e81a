-- uses: school_scopes, counted_enrolments, band_summary
WITH below AS (
    SELECT DISTINCT scope_id AS unit, sid FROM school_scopes WHERE depth < 4
), listed AS (
    SELECT DISTINCT unit, pid, name, year(start_date) AS year, partner
    FROM below JOIN band_summary USING (sid) JOIN programmes USING (pid)
    WHERE partner IS NOT NULL
)
SELECT b.bid, MAP {9: 'district', 10: 'block', 11: 'cluster', 13: 'preschooldistrict', 14: 'project', 15: 'circle'}[hid]
           AS level,
       b.name, count(DISTINCT e.sid) AS schools, count(*) FILTER (sex = 'male') AS boys,
       count(*) FILTER (sex = 'female') AS girls, boys + girls AS students,
       coalesce((SELECT string_agg(concat(name, '|', year, '|', pid, '|', partner), ',' ORDER BY concat(year, '-', pid))
                 FROM listed l WHERE l.unit = b.bid), '') AS programmes
FROM boundaries b
LEFT JOIN below ON unit = b.bid
LEFT JOIN counted_enrolments e ON e.sid = below.sid AND ayid = 102
GROUP BY b.bid, hid, b.name
