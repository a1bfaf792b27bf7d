-- The seven documents nearest to each query, with their labels.
WITH {index_ctes}
SELECT * FROM (
    SELECT s.query_id, CAST(row_number() OVER (PARTITION BY s.query_id ORDER BY s.distance, s.doc_id) AS INTEGER) AS rank,
           s.doc_id, s.distance, l.label
    FROM scored s JOIN latest l USING (doc_id)
) WHERE rank <= 7
