-- uses: counted_enrolments
SELECT ayid, sid, sex, mt, name, bid, count(*) AS num
FROM counted_enrolments
GROUP BY ALL
