-- uses: school_distances
-- Open schools at most 2 km apart, each also paired with itself.
SELECT id AS sid, d.sid AS other
FROM school_distances d
WHERE owner = 'school' AND km <= 2
  AND id IN (SELECT sid FROM schools WHERE status <> 0) AND d.sid IN (SELECT sid FROM schools WHERE status <> 0)
