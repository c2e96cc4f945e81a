-- uses: school_profile, school_card, top_languages, visit_digest, verified_album, facility_consensus, map_points
SELECT p.sid, p.name, l1_name, l2_name, l3_name, closed, boys, girls, c.students,
       (SELECT string_agg(language || ':' || l.students, ';' ORDER BY pos) FROM top_languages l WHERE l.sid = p.sid)
           AS languages,
       (SELECT coalesce(max(v.visits), 0) FROM visit_digest v WHERE v.sid = p.sid) AS visits,
       (SELECT count(*) FROM visit_digest v WHERE v.sid = p.sid AND kind = 'date') AS dates,
       (SELECT count(*) FROM visit_digest v WHERE v.sid = p.sid AND kind = 'comment') AS comments,
       (SELECT count(*) FROM verified_album a WHERE a.sid = p.sid) AS photos,
       (SELECT count(*) FROM facility_consensus f WHERE f.sid = p.sid AND verdict = 'Yes') AS facilities_yes,
       (SELECT count(*) FROM facility_consensus f WHERE f.sid = p.sid AND verdict <> 'Yes') AS facilities_no,
       lon, lat
FROM school_profile p
JOIN school_card c ON c.sid = p.sid
LEFT JOIN map_points ON owner = 'school' AND id = p.sid
