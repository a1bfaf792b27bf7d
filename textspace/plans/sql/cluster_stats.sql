-- Size, similarity sum and mean of every seed cluster, empty ones included.
WITH {index_ctes}
SELECT cluster_id, size, sim_sum, sim_mean FROM cstats
