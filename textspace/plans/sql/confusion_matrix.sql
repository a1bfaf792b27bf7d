-- Every ordered pair of a run's classes with the number of rows that have it.
WITH classes AS (
    SELECT DISTINCT run_id, cls FROM (
        SELECT run_id, label AS cls FROM class_predictions
        UNION ALL SELECT run_id, prediction FROM class_predictions
    ) WHERE cls IS NOT NULL
),
cells AS (
    SELECT run_id, label, prediction, count(*) AS n FROM class_predictions
    WHERE prediction IS NOT NULL GROUP BY ALL
)
SELECT a.run_id, a.cls AS label, b.cls AS prediction, coalesce(c.n, 0) AS n
FROM classes a JOIN classes b USING (run_id)
LEFT JOIN cells c ON c.run_id = a.run_id AND c.label = a.cls AND c.prediction = b.cls
