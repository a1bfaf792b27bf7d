-- Arriving files per collection and UTC day of ingestion: all rows, first arrivals of each file,
-- and rows ingested more than 24 hours after modification.
WITH rows AS (
    SELECT doc_id, collection, ingested_at, CAST(ingested_at AT TIME ZONE 'UTC' AS DATE) AS day,
           ingested_at > modified_at + INTERVAL 24 HOURS AS late
    FROM corpus_files
),
firsts AS (
    SELECT doc_id, arg_min(collection, ingested_at) AS collection, arg_min(day, ingested_at) AS day
    FROM rows GROUP BY doc_id
),
counts AS (SELECT collection, day, count(*) AS rows, count(*) FILTER (WHERE late) AS late FROM rows GROUP BY ALL),
news AS (SELECT collection, day, count(*) AS new_files FROM firsts GROUP BY ALL)
SELECT c.collection, c.day, c.rows, coalesce(n.new_files, 0) AS new_files, c.late
FROM counts c LEFT JOIN news n USING (collection, day)
