-- uses: directory_load, dump_statements, dump_conform_schools
WITH loaded AS (
    SELECT s.*, row_id FROM dump_statements s JOIN directory_load USING (file_path, line_no) WHERE outcome = 'loaded'
)
SELECT s.sid, s.name, s.bid, b.literals[list_position(b.names, 'name')] AS boundary_name,
       a.literals[list_position(a.names, 'area')] AS area, s.moi,
       (SELECT count(*) FROM enrolments e JOIN students USING (stuid) JOIN classes c USING (clid)
        WHERE c.sid = s.sid AND e.ayid = 102 AND e.status = 1) AS students
FROM (FROM dump_conform_schools SEMI JOIN loaded USING (file_path, line_no)) s
JOIN loaded b ON b.table_name = 'tb_boundary' AND b.row_id = s.bid
JOIN loaded a ON a.table_name = 'tb_address' AND a.row_id = s.aid
