-- Lexicon terms listed with two or more distinct lemmas.
SELECT term, list_sort(list(DISTINCT lemma)) AS lemmas, count(*) AS n_rows
FROM lexicon GROUP BY term HAVING count(DISTINCT lemma) > 1
