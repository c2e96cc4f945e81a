-- Each text without the three-line windows that occurred earlier. One doc_id must name one text.
WITH texts AS (SELECT DISTINCT doc_id, string_split(text, chr(10)) AS parts FROM documents),
lines AS (SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) - 1 AS place FROM texts),
filled AS (
    SELECT doc_id, place, trim(line, ' ' || chr(9) || chr(11) || chr(12) || chr(13)) AS bare FROM lines WHERE bare != ''
),
windows AS (
    SELECT doc_id, place, lead(place, 2) OVER onward AS last_place,
           [bare, lead(bare, 1) OVER onward, lead(bare, 2) OVER onward] AS content
    FROM filled WINDOW onward AS (PARTITION BY doc_id ORDER BY place)
    QUALIFY last_place IS NOT NULL
),
later AS (SELECT * FROM windows QUALIFY row_number() OVER (PARTITION BY content ORDER BY doc_id, place) > 1),
removed AS (SELECT DISTINCT doc_id, unnest(generate_series(place, last_place)) AS place FROM later),
runs AS (SELECT *, place - row_number() OVER (PARTITION BY doc_id ORDER BY place) AS run FROM removed),
spans AS (SELECT doc_id, min(place) AS start, max(place) + 1 AS stop FROM runs GROUP BY doc_id, run),
cuts AS (
    SELECT doc_id, sum(stop - start)::BIGINT AS n, string_agg(start || '-' || stop, ',' ORDER BY start) AS listed
    FROM spans GROUP BY doc_id
),
remains AS (
    SELECT doc_id, string_agg(line, chr(10) ORDER BY place) AS rest
    FROM lines ANTI JOIN removed USING (doc_id, place) GROUP BY doc_id
)
SELECT doc_id,
       if(text IS NULL, NULL, coalesce(rest, '')) AS text,
       coalesce(len(parts), 0) AS n_lines,
       coalesce(n, 0) AS n_removed_lines,
       coalesce(listed, '') AS removed_spans
FROM documents JOIN texts USING (doc_id) LEFT JOIN cuts USING (doc_id) LEFT JOIN remains USING (doc_id)
