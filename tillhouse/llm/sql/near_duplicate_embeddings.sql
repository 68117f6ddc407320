-- Every pair of usable vectors is compared by cosine.
WITH RECURSIVE usable AS (
    SELECT vec_id, embedding::DOUBLE[] AS vector
    FROM embeddings
    WHERE list_bool_and([coalesce(isfinite(x), false) FOR x IN embedding]) AND list_bool_or([x <> 0 FOR x IN embedding])
), links AS (
    SELECT one.vec_id, other.vec_id AS partner
    FROM usable AS one JOIN usable AS other ON len(one.vector) = len(other.vector)
    WHERE one.vec_id <> other.vec_id AND list_cosine_similarity(one.vector, other.vector) >= 0.95
), reach AS (
    SELECT vec_id, vec_id AS reached FROM embeddings
    UNION
    SELECT reach.vec_id, partner FROM reach JOIN links ON links.vec_id = reached
)
SELECT vec_id, count(partner) AS n_links, component_id, vec_id = component_id AS kept
FROM (SELECT vec_id, min(reached) AS component_id FROM reach GROUP BY vec_id) LEFT JOIN links USING (vec_id)
GROUP BY vec_id, component_id
