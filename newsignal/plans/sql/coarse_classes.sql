-- Display classes of logged impact classes and labels.
SELECT DISTINCT news_id, model_version,
  CASE WHEN contains(lower(impact_class), 'high') THEN 'high' WHEN contains(lower(impact_class), 'low') THEN 'low' ELSE 'medium' END AS impact_group,
  CASE WHEN upper(predicted_sentiment) = 'POSITIVE' THEN 'positive' WHEN upper(predicted_sentiment) = 'NEGATIVE' THEN 'negative' ELSE 'neutral' END AS sentiment_group
FROM prediction_log
