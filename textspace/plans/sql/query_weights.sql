-- Query terms weighted by their own log frequency and the corpus IDF.
WITH {index_ctes}
SELECT query_id, term, n, tf, idf, weight FROM q_weights
