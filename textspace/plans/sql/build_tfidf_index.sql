-- The sparse TF-IDF index of the latest version of every file.
WITH {index_ctes}
SELECT doc_id, term, n, tf, df, idf, weight FROM tfidf
