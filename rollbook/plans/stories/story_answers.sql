-- uses: packed_pieces
SELECT story_id, sqid, sid, qtext, arg_max(answer, place) AS answer
FROM packed_pieces
JOIN story_questions USING (sqid)
GROUP BY ALL
