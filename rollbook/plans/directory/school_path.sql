-- uses: stored_paths
SELECT sid, upper(name[1]) || lower(name[2:]) AS name,
       l1_id, upper(l1_name[1]) || lower(l1_name[2:]) AS l1_name,
       l2_id, upper(l2_name[1]) || lower(l2_name[2:]) AS l2_name,
       l3_id, upper(l3_name[1]) || lower(l3_name[2:]) AS l3_name,
       btype
FROM stored_paths
