-- Euclidean length and dimension of every dense document vector.
SELECT vec_id, CAST(len(vector) AS INTEGER) AS dim, sqrt(list_sum(list_transform(vector, lambda x: x * x))) AS norm
FROM doc_vectors
