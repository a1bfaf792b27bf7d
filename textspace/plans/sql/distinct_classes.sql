-- Classes in order of their first document along the path order.
WITH {index_ctes}
SELECT CAST(row_number() OVER (ORDER BY min(ordinal)) AS INTEGER) AS class_rank, label,
       arg_min(doc_id, ordinal) AS first_doc_id, count(*) AS n_docs
FROM ordinals WHERE label IS NOT NULL GROUP BY label
