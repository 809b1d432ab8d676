WITH RECURSIVE usable AS MATERIALIZED (
    SELECT vec_id, embedding::DOUBLE[] AS v FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
        AND len([x FOR x IN embedding IF x != 0]) > 0
),
links AS (
    SELECT a.vec_id, b.vec_id AS other FROM usable a JOIN usable b
    ON a.vec_id != b.vec_id AND list_cosine_similarity(a.v, b.v) >= 0.9
),
reach(vec_id, reached) AS (
    SELECT vec_id, vec_id FROM embeddings
    UNION
    SELECT reach.vec_id, other FROM reach JOIN links ON links.vec_id = reached
)
SELECT vec_id, (SELECT count(*) FROM links WHERE links.vec_id = reach.vec_id) AS n_links,
    min(reached) AS component_id, vec_id = min(reached) AS kept
FROM reach GROUP BY vec_id
