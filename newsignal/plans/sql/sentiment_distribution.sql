-- Count and share of scored articles per predicted label.
WITH cur AS (SELECT * FROM news_articles QUALIFY row_number() OVER (PARTITION BY news_id ORDER BY revision DESC) = 1), s AS (SELECT * FROM prediction_log QUALIFY row_number() OVER (PARTITION BY news_id ORDER BY scored_at DESC, model_version DESC) = 1),
j AS (SELECT s.* FROM cur JOIN s USING (news_id) WHERE s.predicted_sentiment IS NOT NULL)
SELECT predicted_sentiment, count(*) AS article_count, count(*) / (SELECT count(*) FROM j) AS share FROM j GROUP BY 1
