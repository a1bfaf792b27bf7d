-- Clean tokens replaced by their lexicon lemma; no rows at all when a lexicon term has two lemmas.
WITH {index_ctes},
conflicts AS (SELECT term FROM lexicon GROUP BY term HAVING count(DISTINCT lemma) > 1),
lemmas AS (SELECT term AS token, min(lemma) AS lemma FROM lexicon GROUP BY term)
SELECT r.doc_id, CAST(r.pos AS INTEGER) AS pos, coalesce(l.lemma, r.token) AS term
FROM doc_token_rows r LEFT JOIN lemmas l USING (token)
WHERE NOT EXISTS (SELECT 1 FROM conflicts)
