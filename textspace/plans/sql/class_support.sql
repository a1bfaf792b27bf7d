-- Documents of each class that queries target, zero for classes without documents.
WITH {index_ctes},
classes AS (SELECT DISTINCT target_label AS label FROM search_queries WHERE target_label IS NOT NULL)
SELECT c.label, count(l.doc_id) AS support FROM classes c LEFT JOIN latest l ON l.label = c.label GROUP BY c.label
