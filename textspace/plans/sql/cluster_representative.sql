-- The member of each cluster whose similarity lies closest to the cluster mean.
WITH {index_ctes},
gaps AS (
    SELECT m.cluster_id, m.doc_id, m.similarity, round(abs(m.similarity - s.sim_mean), 9) AS gap
    FROM members m JOIN cstats s USING (cluster_id) WHERE m.similarity <> 0
)
SELECT cluster_id, arg_min(doc_id, (gap, doc_id)) AS doc_id, arg_min(similarity, (gap, doc_id)) AS similarity, min(gap) AS gap
FROM gaps GROUP BY cluster_id
