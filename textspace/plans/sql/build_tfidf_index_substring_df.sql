-- The TF-IDF index with document frequency counted by substring search in the raw texts.
WITH {index_ctes},
terms AS (SELECT DISTINCT term FROM doc_terms),
sdf AS (SELECT t.term, count(x.doc_id) AS df FROM terms t LEFT JOIN texts x ON contains(x.text, t.term) GROUP BY t.term),
sidf AS (
    SELECT term, df, CASE WHEN df = 0 THEN 0.0 ELSE round_even(log10((SELECT n FROM n_docs) / df) * 1000, 0) / 1000 END AS idf
    FROM sdf
)
SELECT tf.doc_id, tf.term, tf.n, tf.tf, sidf.df, sidf.idf, round_even(tf.tf * sidf.idf * 1000, 0) / 1000 AS weight
FROM tf JOIN sidf USING (term)
