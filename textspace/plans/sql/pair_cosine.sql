-- Cosine similarity of dense vectors that describe the same document.
WITH pairs AS (
    SELECT a.vec_id AS vec_id_a, b.vec_id AS vec_id_b, a.vector AS va, b.vector AS vb
    FROM doc_vectors a JOIN doc_vectors b ON a.doc_id = b.doc_id AND a.vec_id < b.vec_id
    WHERE a.vector IS NOT NULL AND b.vector IS NOT NULL AND len(a.vector) = len(b.vector)
)
SELECT vec_id_a, vec_id_b,
       CASE WHEN list_sum(list_transform(va, lambda x: x * x)) = 0 OR list_sum(list_transform(vb, lambda x: x * x)) = 0 THEN 0.0
            ELSE list_sum(list_transform(list_zip(va, vb), lambda p: p[1] * p[2]))
                 / (sqrt(list_sum(list_transform(va, lambda x: x * x))) * sqrt(list_sum(list_transform(vb, lambda x: x * x)))) END AS cosine
FROM pairs
