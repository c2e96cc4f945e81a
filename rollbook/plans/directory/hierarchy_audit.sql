WITH RECURSIVE above (bid, ancestor) AS (
    SELECT bid, bid FROM boundaries
    UNION
    SELECT a.bid, b.parent FROM above a JOIN boundaries b ON b.bid = a.ancestor WHERE b.parent <> 0
), walk AS (
    SELECT a.bid, count(*) AS steps, bool_or(b.bid IS NULL) AS lost,
           max(b.bid) FILTER (coalesce(b.parent, 0) = 0) AS root_id
    FROM above a
    LEFT JOIN boundaries b ON b.bid = a.ancestor
    GROUP BY a.bid
)
SELECT w.bid,
       CASE WHEN root_id IS NOT NULL THEN 'rooted' WHEN lost THEN 'orphaned' ELSE 'cyclic' END AS state,
       root_id,
       if(root_id IS NULL, NULL, steps)::INT AS depth,
       root_id IS NOT NULL AND steps <= 3 AND b.hid = steps + if(r.btype = 2, 12, 8) AS level_ok,
       (SELECT count(*) FROM schools s WHERE s.bid = w.bid) AS schools
FROM walk w
JOIN boundaries b ON b.bid = w.bid
LEFT JOIN boundaries r ON r.bid = root_id
