-- Occurrences of each analysed term in each document.
WITH {index_ctes}
SELECT doc_id, term, n FROM tf
