-- Rounded logarithmic term frequency of each document and term.
WITH {index_ctes}
SELECT doc_id, term, tf FROM tf
