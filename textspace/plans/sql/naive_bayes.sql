-- Multinomial naive Bayes (add-one smoothing, unsmoothed priors) fitted on labelled files,
-- predicting every unlabelled file; ties go to the lower label.
WITH {index_ctes},
train AS (SELECT doc_id, label FROM latest WHERE label IS NOT NULL),
test AS (SELECT doc_id FROM latest WHERE label IS NULL),
tc AS (SELECT t.label, c.term, sum(c.n) AS cnt FROM tf c JOIN train t USING (doc_id) GROUP BY ALL),
v AS (SELECT count(DISTINCT term) AS v FROM tc),
classes AS (
    SELECT p.label, ln(p.k / (SELECT count(*) FROM train)) AS lp, coalesce(t.total, 0) AS total
    FROM (SELECT label, count(*) AS k FROM train GROUP BY label) p
    LEFT JOIN (SELECT label, sum(cnt) AS total FROM tc GROUP BY label) t USING (label)
),
tcounts AS (SELECT c.doc_id, c.term, c.n FROM tf c JOIN test USING (doc_id) WHERE c.term IN (SELECT term FROM tc)),
scores AS (
    SELECT d.doc_id, k.label,
           k.lp + coalesce(sum(x.n * ln((coalesce(tc.cnt, 0) + 1) / (k.total + (SELECT v FROM v)))), 0) AS score
    FROM test d CROSS JOIN classes k
    LEFT JOIN tcounts x ON x.doc_id = d.doc_id
    LEFT JOIN tc ON tc.label = k.label AND tc.term = x.term
    GROUP BY d.doc_id, k.label, k.lp, k.total
)
SELECT doc_id, arg_min(label, {'s': -score, 'l': label}) AS prediction, max(score) AS log_score
FROM scores GROUP BY doc_id
