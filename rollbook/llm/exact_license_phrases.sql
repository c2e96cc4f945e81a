-- Where the three base phrases stand word for word in each text. One doc_id must name one text.
WITH texts AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM (SELECT DISTINCT doc_id, text FROM documents)
),
placed AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) - 1 AS place FROM texts),
found AS (
    SELECT doc_id, place,
           word || ' ' || lead(word) OVER onward AS two,
           two || ' ' || lead(word, 2) OVER onward AS three,
           CASE WHEN two = 'cc by' THEN 'cc-by'
                WHEN three = 'general public license' THEN 'gpl'
                WHEN three = 'all rights reserved' THEN 'reserved' END AS label
    FROM placed WINDOW onward AS (PARTITION BY doc_id ORDER BY place)
),
counted AS (
    SELECT doc_id, count(*) AS n, min(place) AS first_word, max(place) AS last_word,
           string_agg(DISTINCT label, ',' ORDER BY label) AS listed
    FROM found WHERE label IS NOT NULL GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n, 0) AS n_base, first_word, last_word,
       coalesce(listed, '') AS base_labels
FROM documents JOIN texts USING (doc_id) LEFT JOIN counted USING (doc_id)
