WITH usable AS MATERIALIZED (
    SELECT vec_id, embedding
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), components AS MATERIALIZED (
    SELECT vec_id,
           floor(256 * unnest(embedding)::DOUBLE)::BIGINT AS x,
           generate_subscripts(embedding, 1) AS axis
    FROM usable
), scores AS (
    SELECT q.vec_id AS query_id, c.vec_id, sum(q.x * c.x)::BIGINT AS score
    FROM components q JOIN components c ON q.axis = c.axis AND q.vec_id <> c.vec_id
    WHERE q.vec_id % 50 = 0
    GROUP BY ALL
)
SELECT query_id,
       row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INTEGER AS rank,
       vec_id,
       score
FROM scores
QUALIFY rank <= 5
