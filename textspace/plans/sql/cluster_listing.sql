-- Every clustered document with its path, under its seed's path.
WITH {index_ctes}
SELECT m.cluster_id, s.path AS seed_path, m.doc_id, d.path, m.similarity
FROM members m JOIN latest d ON d.doc_id = m.doc_id JOIN latest s ON s.doc_id = m.cluster_id
WHERE m.similarity <> 0
