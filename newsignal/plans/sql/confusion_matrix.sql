-- True vs predicted label counts per model version, zero cells included.
WITH cur AS (SELECT * FROM news_articles QUALIFY row_number() OVER (PARTITION BY news_id ORDER BY revision DESC) = 1),
p AS (SELECT DISTINCT * FROM prediction_log WHERE predicted_sentiment IS NOT NULL),
pairs AS (SELECT p.model_version, upper(trim(cur.sentiment)) AS t, p.predicted_sentiment AS pr, p.probabilities FROM cur JOIN p USING (news_id)
          WHERE upper(trim(cur.sentiment)) IN ('POSITIVE','NEUTRAL','NEGATIVE')),
l AS (SELECT unnest(['NEGATIVE','NEUTRAL','POSITIVE']) AS x),
g AS (SELECT DISTINCT model_version FROM pairs)
SELECT g.model_version, a.x AS true_label, b.x AS predicted_label,
  (SELECT count(*) FROM pairs q WHERE q.model_version = g.model_version AND q.t = a.x AND q.pr = b.x) AS pair_count
FROM g, l a, l b
