-- Groups of one label linked by a cosine of 0.98, from all pairs. One vec_id must name one row.
WITH RECURSIVE usable AS MATERIALIZED (
    SELECT vec_id, label, embedding::DOUBLE[] AS vector
    FROM embeddings
    WHERE list_bool_and([coalesce(isfinite(x), false) FOR x IN embedding]) AND list_bool_or([x != 0 FOR x IN embedding])
),
pairs AS MATERIALIZED (
    SELECT a.vec_id, b.vec_id AS other, list_cosine_similarity(a.vector, b.vector) AS cosine
    FROM usable a JOIN usable b ON a.label = b.label AND len(a.vector) = len(b.vector) AND a.vec_id != b.vec_id
),
links AS MATERIALIZED (SELECT vec_id, other FROM pairs WHERE cosine >= 0.98),
reached AS (
    SELECT vec_id, other FROM links
    UNION
    SELECT reached.vec_id, links.other FROM reached JOIN links ON links.vec_id = reached.other
),
degrees AS (SELECT vec_id, count(*) AS degree FROM links GROUP BY vec_id),
components AS (SELECT vec_id, min(other) AS least_id FROM reached GROUP BY vec_id)
SELECT vec_id, coalesce(degree, 0) AS n_links, coalesce(least_id, vec_id) AS component_id, vec_id = component_id AS kept
FROM embeddings LEFT JOIN degrees USING (vec_id) LEFT JOIN components USING (vec_id)
