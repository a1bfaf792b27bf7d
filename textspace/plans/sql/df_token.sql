-- Documents holding each analysed term.
WITH {index_ctes}
SELECT term, df FROM idf
