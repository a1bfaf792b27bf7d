-- Distinct analysed terms numbered by first appearance in (doc_id, pos) order.
WITH {index_ctes}
SELECT row_number() OVER (ORDER BY first_doc_id, first_pos) - 1 AS term_id, term, first_doc_id, CAST(first_pos AS INTEGER) AS first_pos
FROM (SELECT term, arg_min(doc_id, (doc_id, pos)) AS first_doc_id, arg_min(pos, (doc_id, pos)) AS first_pos FROM doc_terms GROUP BY term)
