-- Cross-entropy and arg-max accuracy of logged probabilities per model version.
WITH cur AS (SELECT * FROM news_articles QUALIFY row_number() OVER (PARTITION BY news_id ORDER BY revision DESC) = 1),
p AS (SELECT DISTINCT * FROM prediction_log WHERE predicted_sentiment IS NOT NULL),
pairs AS (SELECT p.model_version, upper(trim(cur.sentiment)) AS t, p.predicted_sentiment AS pr, p.probabilities FROM cur JOIN p USING (news_id)
          WHERE upper(trim(cur.sentiment)) IN ('POSITIVE','NEUTRAL','NEGATIVE'))
SELECT model_version, count(*) AS n,
  avg(-ln(least(greatest(probabilities[CASE t WHEN 'NEGATIVE' THEN 1 WHEN 'NEUTRAL' THEN 2 ELSE 3 END], 1e-7), 1 - 1e-7))) AS cross_entropy,
  avg(CASE WHEN list_position(probabilities, list_max(probabilities)) = CASE t WHEN 'NEGATIVE' THEN 1 WHEN 'NEUTRAL' THEN 2 ELSE 3 END THEN 1.0 ELSE 0.0 END) AS accuracy
FROM pairs WHERE probabilities IS NOT NULL GROUP BY model_version
