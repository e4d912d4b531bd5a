-- Five most impactful scored articles with a preview.
WITH cur AS (SELECT * FROM news_articles QUALIFY row_number() OVER (PARTITION BY news_id ORDER BY revision DESC) = 1), s AS (SELECT * FROM prediction_log QUALIFY row_number() OVER (PARTITION BY news_id ORDER BY scored_at DESC, model_version DESC) = 1),
j AS (SELECT cur.news_id, cur.content, cur.date, s.predicted_sentiment, s.impact_score FROM cur JOIN s USING (news_id) WHERE s.impact_score IS NOT NULL)
SELECT CAST(row_number() OVER (ORDER BY impact_score DESC, news_id) AS INTEGER) AS rank, news_id,
  coalesce(substring(content, 1, 100), '') || '...' AS preview, date, predicted_sentiment, impact_score
FROM j ORDER BY impact_score DESC, news_id LIMIT 5
