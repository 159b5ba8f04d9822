WITH RECURSIVE usable AS (
    SELECT vec_id, embedding::DOUBLE[] AS vector
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
      AND len([x FOR x IN embedding IF x <> 0]) > 0
), components AS MATERIALIZED (
    SELECT vec_id, unnest(vector) AS x, generate_subscripts(vector, 1) AS axis FROM usable
), links AS MATERIALIZED (
    SELECT a.vec_id, b.vec_id AS other
    FROM components a JOIN components b ON a.axis = b.axis AND a.vec_id <> b.vec_id
    GROUP BY ALL
    HAVING sum(a.x * b.x) / sqrt(sum(a.x * a.x) * sum(b.x * b.x)) >= 0.9
), reach AS (
    SELECT vec_id, vec_id AS reached FROM embeddings
    UNION
    SELECT reach.vec_id, other FROM reach JOIN links ON reached = links.vec_id
)
SELECT vec_id,
       (SELECT count(*) FROM links WHERE links.vec_id = reach.vec_id) AS n_links,
       min(reached) AS component_id,
       min(reached) = vec_id AS kept
FROM reach
GROUP BY vec_id
