-- Per run and class: support, predictions, true positives, precision, recall and F1.
WITH classes AS (
    SELECT DISTINCT run_id, cls FROM (
        SELECT run_id, label AS cls FROM class_predictions
        UNION ALL SELECT run_id, prediction FROM class_predictions
    ) WHERE cls IS NOT NULL
),
measures AS (
    SELECT c.run_id, c.cls AS label,
           count(*) FILTER (WHERE p.label = c.cls) AS support,
           count(*) FILTER (WHERE p.prediction = c.cls) AS predicted,
           count(*) FILTER (WHERE p.label = c.cls AND p.prediction = c.cls) AS tp
    FROM classes c JOIN class_predictions p ON p.run_id = c.run_id GROUP BY ALL
),
scored AS (
    SELECT *,
           CASE WHEN predicted = 0 THEN 0.0 ELSE tp / predicted END AS precision,
           CASE WHEN support = 0 THEN 0.0 ELSE tp / support END AS recall
    FROM measures
),
f AS (
    SELECT *, CASE WHEN precision + recall = 0 THEN 0.0 ELSE 2 * precision * recall / (precision + recall) END AS f1
    FROM scored
),
runs AS (SELECT run_id, count(*) AS n_rows FROM class_predictions GROUP BY run_id)
SELECT run_id, label, support, predicted, tp, precision, recall, f1 FROM f
