-- Per targeted query: retrieved labelled documents, accuracy and support-weighted F1.
WITH {index_ctes},
nn AS (
    SELECT * FROM (
        SELECT query_id, doc_id, row_number() OVER (PARTITION BY query_id ORDER BY distance, doc_id) AS rank FROM scored
    ) WHERE rank <= 7
),
targets AS (SELECT query_id, target_label FROM queries WHERE target_label IS NOT NULL),
labelled AS (SELECT doc_id, label FROM latest WHERE label IS NOT NULL),
preds AS (
    SELECT t.query_id, d.doc_id, d.label, nn.doc_id IS NOT NULL AS retrieved,
           CASE WHEN nn.doc_id IS NOT NULL THEN t.target_label ELSE d.label END AS prediction
    FROM targets t CROSS JOIN labelled d LEFT JOIN nn ON nn.query_id = t.query_id AND nn.doc_id = d.doc_id
),
per_class AS (
    SELECT query_id, label AS c, count(*) AS support, count(*) FILTER (WHERE prediction = label) AS tp FROM preds GROUP BY ALL
),
per_pred AS (SELECT query_id, prediction AS c, count(*) AS predicted FROM preds GROUP BY ALL),
f AS (
    SELECT k.query_id, k.support,
           CASE WHEN coalesce(p.predicted, 0) = 0 THEN 0.0 ELSE k.tp / p.predicted END AS pr,
           k.tp / k.support AS rc
    FROM per_class k LEFT JOIN per_pred p USING (query_id, c)
),
wf AS (
    SELECT query_id, sum(support * CASE WHEN pr + rc = 0 THEN 0.0 ELSE 2 * pr * rc / (pr + rc) END) / sum(support) AS weighted_f1
    FROM f GROUP BY query_id
),
acc AS (
    SELECT query_id, count(*) FILTER (WHERE retrieved) AS n_retrieved_labelled,
           count(*) FILTER (WHERE prediction = label) / count(*) AS accuracy
    FROM preds GROUP BY query_id
)
SELECT t.query_id, coalesce(a.n_retrieved_labelled, 0) AS n_retrieved_labelled, coalesce(a.accuracy, 0.0) AS accuracy,
       coalesce(w.weighted_f1, 0.0) AS weighted_f1
FROM targets t LEFT JOIN acc a USING (query_id) LEFT JOIN wf w USING (query_id)
