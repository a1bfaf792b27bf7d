-- Each query's text with the path and score of each of its top-ten documents.
WITH {index_ctes},
top AS (
    SELECT * FROM (
        SELECT query_id, CAST(row_number() OVER (PARTITION BY query_id ORDER BY score DESC, doc_id) AS INTEGER) AS rank, doc_id, score
        FROM scored WHERE score > 0
    ) WHERE rank <= 10
)
SELECT t.query_id, q.text AS query_text, t.rank, t.doc_id, l.path, t.score
FROM top t JOIN queries q USING (query_id) JOIN latest l ON l.doc_id = t.doc_id
