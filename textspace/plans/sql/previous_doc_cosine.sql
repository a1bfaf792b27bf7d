-- Rounded cosine of each document with the one before it in path order; the first doc_pairs with the last.
WITH {index_ctes},
n AS (SELECT count(*) AS n FROM ordinals),
doc_pairs AS (
    SELECT a.doc_id, b.doc_id AS prev_doc_id
    FROM ordinals a JOIN ordinals b ON b.ordinal = (a.ordinal - 1 + (SELECT n FROM n)) % (SELECT n FROM n)
),
pair_dots AS (
    SELECT p.doc_id, sum(x.w * y.w) AS dot
    FROM doc_pairs p JOIN dw x ON x.doc_id = p.doc_id JOIN dw y ON y.doc_id = p.prev_doc_id AND y.term = x.term
    GROUP BY p.doc_id
)
SELECT p.doc_id, p.prev_doc_id,
       CASE WHEN a.ss = 0 OR b.ss = 0 THEN 0.0
            ELSE round_even(coalesce(d.dot, 0) / (sqrt(CAST(a.ss AS DOUBLE)) * sqrt(CAST(b.ss AS DOUBLE))) * 1000, 0) / 1000 END AS cosine
FROM doc_pairs p LEFT JOIN pair_dots d USING (doc_id) JOIN dss a ON a.doc_id = p.doc_id JOIN dss b ON b.doc_id = p.prev_doc_id
