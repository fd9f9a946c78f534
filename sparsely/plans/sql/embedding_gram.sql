-- position-by-position sums of element products over all vectors
WITH e AS (
    SELECT vec_id, CAST(p - 1 AS BIGINT) AS p, CAST(embedding[p] AS DOUBLE) AS x
    FROM (SELECT vec_id, embedding, generate_subscripts(embedding, 1) AS p FROM embeddings WHERE embedding IS NOT NULL)
    WHERE embedding[p] IS NOT NULL AND vec_id IS NOT NULL
)
SELECT a.p AS i, b.p AS j, sum(a.x * b.x) AS v FROM e a JOIN e b ON a.vec_id = b.vec_id GROUP BY a.p, b.p
