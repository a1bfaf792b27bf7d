-- Majority class of each query's seven nearest labelled documents; ties go to the best-ranked class.
WITH {index_ctes},
nn AS (
    SELECT * FROM (
        SELECT s.query_id, l.label, row_number() OVER (PARTITION BY s.query_id ORDER BY s.distance, s.doc_id) AS rank
        FROM scored s JOIN latest l USING (doc_id) WHERE l.label IS NOT NULL
    ) WHERE rank <= 7
),
votes AS (SELECT query_id, label, count(*) AS votes, min(rank) AS best FROM nn GROUP BY ALL)
SELECT query_id, arg_max(label, {'v': votes, 'b': -best}) AS prediction, CAST(max(votes) AS INTEGER) AS votes
FROM votes GROUP BY query_id
