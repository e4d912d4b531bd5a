-- Accuracy and support-weighted precision, recall, F1 per model version.
WITH cur AS (SELECT * FROM news_articles QUALIFY row_number() OVER (PARTITION BY news_id ORDER BY revision DESC) = 1),
p AS (SELECT DISTINCT * FROM prediction_log WHERE predicted_sentiment IS NOT NULL),
pairs AS (SELECT p.model_version, upper(trim(cur.sentiment)) AS t, p.predicted_sentiment AS pr, p.probabilities FROM cur JOIN p USING (news_id)
          WHERE upper(trim(cur.sentiment)) IN ('POSITIVE','NEUTRAL','NEGATIVE')),
labs AS (SELECT DISTINCT model_version, t AS label FROM pairs UNION SELECT DISTINCT model_version, pr FROM pairs),
per AS (
  SELECT l.model_version, l.label,
    (SELECT count(*) FROM pairs q WHERE q.model_version = l.model_version AND q.t = l.label AND q.pr = l.label) AS tp,
    (SELECT count(*) FROM pairs q WHERE q.model_version = l.model_version AND q.t = l.label) AS sup,
    (SELECT count(*) FROM pairs q WHERE q.model_version = l.model_version AND q.pr = l.label) AS prd
  FROM labs l
),
sc AS (
  SELECT *, CASE WHEN prd = 0 THEN 0.0 ELSE tp / prd END AS p, CASE WHEN sup = 0 THEN 0.0 ELSE tp / sup END AS r FROM per
),
sc2 AS (SELECT *, CASE WHEN p + r = 0 THEN 0.0 ELSE 2 * p * r / (p + r) END AS f FROM sc),
agg AS (
  SELECT model_version, sum(sup) AS n, sum(tp) AS tp, count(*) AS nl,
    sum(p * sup) / sum(sup) AS pw, sum(r * sup) / sum(sup) AS rw, sum(f * sup) / sum(sup) AS fw,
    arg_max(p, (label = 'POSITIVE', label)) AS pp, arg_max(r, (label = 'POSITIVE', label)) AS rp, arg_max(f, (label = 'POSITIVE', label)) AS fp
  FROM sc2 GROUP BY model_version
)
SELECT model_version, n, tp / n AS accuracy,
  CASE WHEN nl = 2 THEN pp ELSE pw END AS precision_weighted,
  CASE WHEN nl = 2 THEN rp ELSE rw END AS recall_weighted,
  CASE WHEN nl = 2 THEN fp ELSE fw END AS f1_weighted
FROM agg
