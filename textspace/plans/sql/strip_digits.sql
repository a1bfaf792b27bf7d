-- Every file row with every digit character removed.
SELECT doc_id, modified_at, regexp_replace(text, '{digits}', '', 'g') AS text FROM corpus_files
