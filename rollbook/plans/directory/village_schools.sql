SELECT sid, area AS village, upper(s.name[1]) || lower(s.name[2:]) AS name,
       row_number() OVER (PARTITION BY area ORDER BY s.name, sid)::INT AS pos
FROM schools s
WHERE area IS NOT NULL
