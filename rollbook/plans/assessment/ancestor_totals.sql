-- uses: assessed_totals, school_scopes
SELECT s.sid, own.cohort, own.assid, s.level, own.pid, s.scope_id, upper(s.name[1]) || lower(s.name[2:]) AS name,
       above.total, own.total AS school_total
FROM assessed_totals own
JOIN school_scopes s ON s.sid = own.scope_id AND s.depth < 4
JOIN assessed_totals above
  ON above.level = s.level AND above.scope_id = s.scope_id AND above.cohort = own.cohort AND above.assid = own.assid
WHERE own.level IN ('school', 'preschool')
