-- The last assessment of each programme to start, baselines aside.
SELECT pid, assid
FROM assessments
WHERE NOT baseline AND start_date IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY pid ORDER BY start_date DESC, assid DESC) = 1
