-- uses: delivered_once, story_field_checks, school_card
SELECT *, row_number() OVER (PARTITION BY bid ORDER BY last_visit NULLS FIRST, students DESC, sid)::INT AS pos
FROM (
    SELECT s.sid, bid,
           (SELECT max(visit_date) FROM delivered_once t JOIN story_field_checks USING (story_id)
            WHERE t.sid = s.sid AND epoch(visit_date) <= epoch(received_at)) AS last_visit,
           c.students
    FROM schools s
    JOIN school_card c ON c.sid = s.sid
    WHERE status <> 0
)
