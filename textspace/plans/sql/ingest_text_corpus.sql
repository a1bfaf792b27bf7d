-- The clean document table: latest version per file, numbered in path order.
WITH {index_ctes},
versions AS (SELECT doc_id, count(DISTINCT modified_at) AS n_versions FROM corpus_files GROUP BY doc_id)
SELECT l.doc_id, o.ordinal, l.path, l.collection, l.label,
       coalesce(regexp_replace(l.text, '^\x{feff}', ''), '') AS text, l.text IS NOT NULL AS readable,
       v.n_versions, l.modified_at
FROM latest l JOIN ordinals o USING (doc_id) JOIN versions v USING (doc_id)
