-- The report's DF and IDF table in vocabulary order (terms numbered by first appearance).
WITH {index_ctes},
firsts AS (SELECT term, min({'d': doc_id, 'p': pos}) AS f FROM doc_terms GROUP BY term),
vocab AS (SELECT row_number() OVER (ORDER BY f.d, f.p) - 1 AS term_id, term FROM firsts)
SELECT v.term_id, v.term, i.df, i.idf FROM vocab v JOIN idf i USING (term)
