-- Rounded distance of every query to every document, with the document's label.
WITH {index_ctes}
SELECT s.query_id, s.doc_id, s.distance, l.label FROM scored s JOIN latest l USING (doc_id)
