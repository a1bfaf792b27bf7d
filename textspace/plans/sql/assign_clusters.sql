-- Each document under every seed reaching its greatest positive cosine.
WITH {index_ctes}
SELECT cluster_id, doc_id, similarity FROM members
