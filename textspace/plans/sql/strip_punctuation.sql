-- Every file row with its 32 ASCII punctuation marks removed.
SELECT doc_id, modified_at, regexp_replace(text, '{punct}', '', 'g') AS text FROM corpus_files
