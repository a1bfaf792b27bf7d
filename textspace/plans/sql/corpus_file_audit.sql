-- Per collection: rows, files and the ingestion problems among them.
WITH base AS (
    SELECT collection, count(*) AS rows, count(DISTINCT doc_id) AS files,
           count(*) FILTER (WHERE text IS NULL) AS null_text,
           count(*) FILTER (WHERE text = '') AS empty_text,
           count(*) FILTER (WHERE text <> '' AND NOT regexp_matches(text, '[^{space}]')) AS blank_text,
           count(*) FILTER (WHERE ingested_at > modified_at + INTERVAL 24 HOURS) AS late
    FROM corpus_files GROUP BY collection
),
uniq AS (SELECT collection, count(*) AS d FROM (SELECT DISTINCT * FROM corpus_files) GROUP BY collection),
pairs AS (SELECT collection, count(*) AS p FROM (SELECT DISTINCT collection, doc_id, modified_at FROM corpus_files) GROUP BY collection)
SELECT b.collection, b.rows, b.files, b.null_text, b.empty_text, b.blank_text,
       b.rows - u.d AS redelivered, p.p - b.files AS versions, b.late
FROM base b JOIN uniq u USING (collection) JOIN pairs p USING (collection)
