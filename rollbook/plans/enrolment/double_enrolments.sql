-- uses: counted_enrolments
SELECT ayid, cid, count(*) AS enrolments, count(DISTINCT stuid) AS records, count(DISTINCT clid) AS classes,
       count(DISTINCT sid) AS schools,
       CASE WHEN count(DISTINCT stuid) > 1 THEN 'several_records'
            WHEN count(DISTINCT sid) > 1 THEN 'several_schools'
            WHEN count(DISTINCT clid) > 1 THEN 'several_classes'
            ELSE 'repeated_row' END AS cause
FROM counted_enrolments
GROUP BY ayid, cid
HAVING count(*) > 1
