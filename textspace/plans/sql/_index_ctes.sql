latest AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY doc_id ORDER BY modified_at DESC) AS rn
        FROM corpus_files
    ) WHERE rn = 1
),
texts AS (SELECT doc_id, coalesce(text, '') AS text FROM latest),
stops AS (SELECT DISTINCT word FROM stop_words WHERE lang = 'en'),
doc_tokens AS (
    SELECT doc_id, flatten(list_transform(
        regexp_extract_all(
            regexp_replace(regexp_replace(regexp_replace(text, '{punct}', '', 'g'), '{digits}', '', 'g'), '([“”])', ' \1 ', 'g'),
            '[^{space}]+'),
        lambda x: CASE WHEN x IN ('cannot', 'gonna', 'gotta', 'wanna') THEN [x[1:3], x[4:]] ELSE [x] END)) AS toks
    FROM texts
),
doc_token_rows AS (
    SELECT doc_id, unnest(toks) AS token, generate_subscripts(toks, 1) - 1 AS pos FROM doc_tokens
),
doc_terms AS (
    SELECT doc_id, token AS term,
           row_number() OVER (PARTITION BY doc_id ORDER BY pos) - 1 AS pos
    FROM doc_token_rows WHERE token NOT IN (SELECT word FROM stops)
),
n_docs AS (SELECT count(*) AS n FROM texts),
tf AS (
    SELECT doc_id, term, count(*) AS n, round_even((1 + log10(count(*))) * 1000, 0) / 1000 AS tf
    FROM doc_terms GROUP BY doc_id, term
),
idf AS (
    SELECT term, count(*) AS df, round_even(log10((SELECT n FROM n_docs) / count(*)) * 1000, 0) / 1000 AS idf
    FROM tf GROUP BY term
),
tfidf AS (
    SELECT tf.doc_id, tf.term, tf.n, tf.tf, idf.df, idf.idf,
           round_even(tf.tf * idf.idf * 1000, 0) / 1000 AS weight
    FROM tf JOIN idf USING (term)
),
dw AS (SELECT doc_id, term, CAST(round(weight * 1000) AS BIGINT) AS w FROM tfidf WHERE weight <> 0),
dss AS (
    SELECT t.doc_id, coalesce(sum(dw.w * dw.w), 0) AS ss
    FROM texts t LEFT JOIN dw USING (doc_id) GROUP BY t.doc_id
),
queries AS (
    SELECT query_id, coalesce(text, '') AS text, coalesce(top_k, 10) AS top_k, target_label FROM search_queries
),
q_tokens AS (
    SELECT query_id, flatten(list_transform(
        regexp_extract_all(
            regexp_replace(regexp_replace(regexp_replace(text, '{punct}', '', 'g'), '{digits}', '', 'g'), '([“”])', ' \1 ', 'g'),
            '[^{space}]+'),
        lambda x: CASE WHEN x IN ('cannot', 'gonna', 'gotta', 'wanna') THEN [x[1:3], x[4:]] ELSE [x] END)) AS toks
    FROM queries
),
q_terms AS (
    SELECT query_id, term FROM (SELECT query_id, unnest(toks) AS term FROM q_tokens)
    WHERE term NOT IN (SELECT word FROM stops)
),
q_weights AS (
    SELECT q.query_id, q.term, q.n, q.tf, coalesce(idf.idf, 0) AS idf,
           round_even(q.tf * coalesce(idf.idf, 0) * 1000, 0) / 1000 AS weight
    FROM (
        SELECT query_id, term, count(*) AS n, round_even((1 + log10(count(*))) * 1000, 0) / 1000 AS tf
        FROM q_terms GROUP BY query_id, term
    ) q LEFT JOIN idf USING (term)
),
qw AS (SELECT query_id, term, CAST(round(weight * 1000) AS BIGINT) AS w FROM q_weights WHERE weight <> 0),
qss AS (
    SELECT q.query_id, coalesce(sum(qw.w * qw.w), 0) AS ss
    FROM queries q LEFT JOIN qw USING (query_id) GROUP BY q.query_id
),
dots AS (SELECT qw.query_id, dw.doc_id, sum(qw.w * dw.w) AS dot FROM qw JOIN dw USING (term) GROUP BY ALL),
pairs AS (
    SELECT qss.query_id, dss.doc_id, qss.ss AS ssq, dss.ss AS ssd, coalesce(dots.dot, 0) AS dot
    FROM qss CROSS JOIN dss LEFT JOIN dots ON dots.query_id = qss.query_id AND dots.doc_id = dss.doc_id
),
scored AS (
    SELECT query_id, doc_id,
           CASE WHEN ssq = 0 OR ssd = 0 THEN 0.0
                ELSE round_even(CAST(dot AS DOUBLE) / (sqrt(CAST(ssq AS DOUBLE)) * sqrt(CAST(ssd AS DOUBLE))) * 1000, 0) / 1000 END AS score,
           round_even(sqrt(greatest(CAST(ssq + ssd - 2 * dot AS DOUBLE), 0)) / 1000 * 1000, 0) / 1000 AS distance
    FROM pairs
),
ordinals AS (
    SELECT doc_id, path, label, row_number() OVER (ORDER BY path, doc_id) - 1 AS ordinal FROM latest
),
seeds AS (
    SELECT doc_id, row_number() OVER (ORDER BY md5('42:' || CAST(doc_id AS VARCHAR))) AS seed_rank
    FROM (SELECT DISTINCT doc_id FROM dw)
    ORDER BY md5('42:' || CAST(doc_id AS VARCHAR)) LIMIT 3
),
seed_sims AS (
    SELECT s.doc_id AS cluster_id, d.doc_id, sum(d.w * s.w) AS dot
    FROM dw d JOIN dw s ON d.term = s.term AND s.doc_id IN (SELECT doc_id FROM seeds)
    GROUP BY ALL
),
members_all AS (
    SELECT ss.cluster_id, ss.doc_id,
           CAST(ss.dot AS DOUBLE) / (sqrt(CAST(a.ss AS DOUBLE)) * sqrt(CAST(b.ss AS DOUBLE))) AS similarity
    FROM seed_sims ss JOIN dss a ON a.doc_id = ss.doc_id JOIN dss b ON b.doc_id = ss.cluster_id
),
members AS (
    SELECT cluster_id, doc_id, similarity FROM (
        SELECT *, max(similarity) OVER (PARTITION BY doc_id) AS best FROM members_all
    ) WHERE similarity = best AND similarity > 0
),
cstats AS (
    SELECT s.doc_id AS cluster_id, count(m.doc_id) AS size, coalesce(sum(m.similarity), 0.0) AS sim_sum,
           CASE WHEN count(m.doc_id) = 0 THEN NULL ELSE sum(m.similarity) / count(m.doc_id) END AS sim_mean
    FROM seeds s LEFT JOIN members m ON m.cluster_id = s.doc_id GROUP BY s.doc_id
)
