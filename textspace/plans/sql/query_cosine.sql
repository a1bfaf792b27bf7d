-- Rounded cosine of every query with every document, zero scores included.
WITH {index_ctes}
SELECT query_id, doc_id, score FROM scored
