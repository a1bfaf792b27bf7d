-- Token document frequency and IDF of every analysed term.
WITH {index_ctes}
SELECT term, df, idf FROM idf
