-- Scored articles by clipped impact, nulls last.
WITH cur AS (SELECT * FROM news_articles QUALIFY row_number() OVER (PARTITION BY news_id ORDER BY revision DESC) = 1), s AS (SELECT * FROM prediction_log QUALIFY row_number() OVER (PARTITION BY news_id ORDER BY scored_at DESC, model_version DESC) = 1),
j AS (SELECT news_id, CASE WHEN s.impact_score IS NULL THEN NULL ELSE least(greatest(s.impact_score, 0), 100) END AS impact_score, s.predicted_sentiment FROM cur JOIN s USING (news_id))
SELECT row_number() OVER (ORDER BY impact_score DESC NULLS LAST, news_id) AS rank, news_id, impact_score, predicted_sentiment FROM j
