-- Presence of each analysed term in each document.
WITH {index_ctes}
SELECT DISTINCT doc_id, term, CAST(1 AS INTEGER) AS present FROM doc_terms
