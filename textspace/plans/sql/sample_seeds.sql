-- The three seed documents: smallest MD5 of '42:<doc_id>' among documents with a non-zero weight.
WITH {index_ctes}
SELECT CAST(seed_rank AS INTEGER) AS seed_rank, doc_id FROM seeds
