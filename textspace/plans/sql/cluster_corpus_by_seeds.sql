-- Every document under its most cosine-similar seed among three sampled seed documents.
WITH {index_ctes}
SELECT cluster_id, doc_id, similarity FROM members
