-- Clean tokens of every document in order.
WITH {index_ctes}
SELECT doc_id, CAST(pos AS INTEGER) AS pos, token FROM doc_token_rows
