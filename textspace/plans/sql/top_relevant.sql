-- The ten documents of highest positive cosine per query.
WITH {index_ctes}
SELECT * FROM (
    SELECT query_id, CAST(row_number() OVER (PARTITION BY query_id ORDER BY score DESC, doc_id) AS INTEGER) AS rank,
           doc_id, score
    FROM scored WHERE score > 0
) WHERE rank <= 10
