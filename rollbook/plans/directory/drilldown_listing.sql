WITH chain AS (
    SELECT t.btype = 2 AS preschool, t.bid AS top_id, m.bid AS middle_id, m.name AS middle_name,
           b.bid AS bottom_id, b.name AS bottom_name
    FROM boundaries t
    JOIN boundaries m ON m.parent = t.bid
    JOIN boundaries b ON b.parent = m.bid
), child (level, scope_id, child_id, name) AS (
    SELECT if(preschool, 'preschooldistrict', 'district'), top_id, middle_id, middle_name FROM chain
    UNION
    SELECT if(preschool, 'project', 'block'), middle_id, bottom_id, bottom_name FROM chain
    UNION
    SELECT if(preschool, 'circle', 'cluster'), bottom_id, sid, name FROM chain JOIN schools ON bid = bottom_id
)
SELECT level, scope_id, child_id, upper(name[1]) || lower(name[2:]) AS child_name,
       row_number() OVER (PARTITION BY level, scope_id ORDER BY name, child_id)::INT AS pos
FROM child
