-- Every query with null text as empty, top_k defaulted and blank queries flagged.
SELECT query_id, coalesce(text, '') AS text, CAST(coalesce(top_k, 10) AS INTEGER) AS top_k,
       NOT regexp_matches(coalesce(text, ''), '[^{space}]') AS is_empty
FROM search_queries
