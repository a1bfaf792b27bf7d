-- Clean tokens without English stop words, keeping their original positions.
WITH {index_ctes}
SELECT doc_id, CAST(pos AS INTEGER) AS pos, token FROM doc_token_rows WHERE token NOT IN (SELECT word FROM stops)
