-- The analysed term stream: clean tokens replaced by their lemma (the first-sorting
-- lemma of a repeated lexicon term), then English stop words dropped; positions are
-- counted among the kept terms.
WITH {index_ctes},
lemmas AS (SELECT term AS token, min(lemma) AS lemma FROM lexicon GROUP BY term),
lemmatized AS (
    SELECT r.doc_id, r.pos, coalesce(l.lemma, r.token) AS term
    FROM doc_token_rows r LEFT JOIN lemmas l USING (token)
)
SELECT doc_id, CAST(row_number() OVER (PARTITION BY doc_id ORDER BY pos) - 1 AS INTEGER) AS pos, term
FROM lemmatized WHERE term NOT IN (SELECT word FROM stops)
