-- The sparse TF-IDF index over lemmas: clean tokens are replaced by their lemma before
-- English stop words are dropped.
WITH {index_ctes},
lemmas AS (SELECT term AS token, min(lemma) AS lemma FROM lexicon GROUP BY term),
lemma_tf AS (
    SELECT doc_id, term, count(*) AS n, round_even((1 + log10(count(*))) * 1000, 0) / 1000 AS tf
    FROM (SELECT r.doc_id, coalesce(l.lemma, r.token) AS term FROM doc_token_rows r LEFT JOIN lemmas l USING (token))
    WHERE term NOT IN (SELECT word FROM stops) GROUP BY doc_id, term
),
lemma_idf AS (
    SELECT term, count(*) AS df, round_even(log10((SELECT n FROM n_docs) / count(*)) * 1000, 0) / 1000 AS idf
    FROM lemma_tf GROUP BY term
)
SELECT doc_id, term, n, tf, df, idf, round_even(tf * idf * 1000, 0) / 1000 AS weight
FROM lemma_tf JOIN lemma_idf USING (term)
