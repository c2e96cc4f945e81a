WITH item AS (SELECT * FROM story_questions WHERE display AND hiertype IN (1, 2))
SELECT sqid, pos::INT AS pos, hiertype, qtext, qtype,
       if(qtype = 'checkbox', choices[pos][1], qfield) AS field,
       if(qtype = 'checkbox', choices[pos][2], choices[pos][1]) AS label
FROM (SELECT *, generate_subscripts(choices, 1) AS pos FROM item)
UNION ALL
SELECT sqid, 0, hiertype, qtext, qtype, qfield, NULL FROM item WHERE coalesce(len(choices), 0) = 0
