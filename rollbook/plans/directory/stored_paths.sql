-- Each school with its three ancestors and all names as stored.
SELECT s.sid, s.name, l1.bid AS l1_id, l1.name AS l1_name, l2.bid AS l2_id, l2.name AS l2_name,
       l3.bid AS l3_id, l3.name AS l3_name, l1.btype
FROM schools s
JOIN boundaries l3 ON l3.bid = s.bid
JOIN boundaries l2 ON l2.bid = l3.parent
JOIN boundaries l1 ON l1.bid = l2.parent
