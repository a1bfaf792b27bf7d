-- Files below a class folder, with the class taken from the path and checked against the label.
WITH {index_ctes},
parts AS (
    SELECT doc_id, path, collection, label,
           regexp_extract(path, '^/data/corpora/[^/]+/(.*)$', 1) AS rest
    FROM latest
),
labelled AS (
    SELECT *, CASE WHEN regexp_matches(rest, '^[^/]+/') THEN regexp_extract(rest, '^([^/]+)/', 1) END AS path_label FROM parts
)
SELECT doc_id, path, collection, path_label, label, path_label IS NOT DISTINCT FROM label AS label_ok
FROM labelled WHERE path_label IS NOT NULL
