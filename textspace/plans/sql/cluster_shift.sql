-- Distance of the seed-cluster summaries from their start (1, 1), and whether it is within 0.01.
WITH {index_ctes}
SELECT coalesce(sum(sqrt((size - 1) * (size - 1) + (sim_sum - 1) * (sim_sum - 1))), 0.0) AS shift,
       coalesce(sum(sqrt((size - 1) * (size - 1) + (sim_sum - 1) * (sim_sum - 1))), 0.0) <= 0.01 AS converged
FROM cstats
