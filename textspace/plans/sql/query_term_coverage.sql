-- Each query's distinct terms, split into those the corpus knows and those it does not.
WITH {index_ctes},
known AS (
    SELECT q.query_id, q.term, idf.df, idf.idf FROM (SELECT DISTINCT query_id, term FROM q_terms) q LEFT JOIN idf USING (term)
)
SELECT q.query_id, count(k.term) AS n_terms,
       coalesce(list(k.term ORDER BY k.term) FILTER (k.df IS NOT NULL), []) AS found,
       coalesce(list(k.df ORDER BY k.term) FILTER (k.df IS NOT NULL), []) AS found_df,
       coalesce(list(k.idf ORDER BY k.term) FILTER (k.df IS NOT NULL), []) AS found_idf,
       coalesce(list(k.term ORDER BY k.term) FILTER (k.term IS NOT NULL AND k.df IS NULL), []) AS missing,
       coalesce(bool_or(k.idf > 0), false) AS can_match
FROM queries q LEFT JOIN known k USING (query_id) GROUP BY q.query_id
