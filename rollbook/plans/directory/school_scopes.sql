-- uses: stored_paths
SELECT sid, 1 AS depth, if(btype = 2, 'preschooldistrict', 'district') AS level, l1_id AS scope_id, l1_name AS name
FROM stored_paths
UNION ALL
SELECT sid, 2, if(btype = 2, 'project', 'block'), l2_id, l2_name FROM stored_paths
UNION ALL
SELECT sid, 3, if(btype = 2, 'circle', 'cluster'), l3_id, l3_name FROM stored_paths
UNION ALL
SELECT sid, 4, if(btype = 2, 'preschool', 'school'), sid, name FROM stored_paths
