-- uses: walkable_pairs, school_card
SELECT w.sid, max(c.students) FILTER (other = w.sid) AS students, count(*) - 1 AS neighbours,
       sum(if(other = w.sid, 0, c.students))::BIGINT AS neighbour_students
FROM walkable_pairs w
JOIN school_card c ON c.sid = other
GROUP BY w.sid
