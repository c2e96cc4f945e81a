-- uses: dump_conform_schools
WITH change AS (
    SELECT sid, bid, dise_code, name, cat, sex, moi, mgmt, status
    FROM dump_conform_schools
    WHERE sid IS NOT NULL AND bid IS NOT NULL AND name IS NOT NULL AND status IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY sid ORDER BY file_path DESC, line_no DESC) = 1
), stored AS (
    SELECT sid, bid, dise_code, name, cat, sex, moi, mgmt, status FROM schools
)
SELECT *, 'kept' AS action FROM stored ANTI JOIN change USING (sid)
UNION ALL
SELECT *, 'inserted' FROM change ANTI JOIN stored USING (sid)
UNION ALL
SELECT *, 'unchanged' FROM (FROM change INTERSECT FROM stored)
UNION ALL
SELECT *, 'updated' FROM (FROM change EXCEPT FROM stored) SEMI JOIN stored USING (sid)
