-- Rounded cosine of each document with the next one in path order.
WITH {index_ctes},
doc_pairs AS (
    SELECT a.ordinal, a.doc_id, b.doc_id AS next_doc_id FROM ordinals a JOIN ordinals b ON b.ordinal = a.ordinal + 1
),
pair_dots AS (
    SELECT p.ordinal, sum(x.w * y.w) AS dot
    FROM doc_pairs p JOIN dw x ON x.doc_id = p.doc_id JOIN dw y ON y.doc_id = p.next_doc_id AND y.term = x.term
    GROUP BY p.ordinal
),
sums AS (
    SELECT p.ordinal, p.doc_id, p.next_doc_id, coalesce(d.dot, 0) AS dot, a.ss AS ss_a, b.ss AS ss_b
    FROM doc_pairs p LEFT JOIN pair_dots d USING (ordinal) JOIN dss a ON a.doc_id = p.doc_id JOIN dss b ON b.doc_id = p.next_doc_id
)
SELECT doc_id, next_doc_id,
       CASE WHEN ss_a = 0 OR ss_b = 0 THEN 0.0
            ELSE round_even(dot / (sqrt(CAST(ss_a AS DOUBLE)) * sqrt(CAST(ss_b AS DOUBLE))) * 1000, 0) / 1000 END AS cosine
FROM sums
