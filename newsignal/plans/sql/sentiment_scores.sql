-- Sentiment category, sign, ratios and impact from vendor scores.
WITH cur AS (SELECT * FROM news_articles QUALIFY row_number() OVER (PARTITION BY news_id ORDER BY revision DESC) = 1)
SELECT news_id,
  CASE WHEN compound > 0.05 THEN 'POSITIVE' WHEN compound < -0.05 THEN 'NEGATIVE' ELSE 'NEUTRAL' END AS sentiment_category,
  CAST(CASE WHEN compound > 0.05 THEN 1 WHEN compound < -0.05 THEN -1 ELSE 0 END AS INTEGER) AS sentiment_sign,
  pos - neg AS sentiment_polarity, pos + neg AS sentiment_magnitude,
  pos / CASE WHEN neg = 0 THEN 0.001 ELSE neg END AS sentiment_ratio,
  1 - neu AS sentiment_certainty, abs(compound) * 100 AS impact_magnitude,
  CASE WHEN abs(compound) * 100 > 0 AND abs(compound) * 100 <= 20 THEN 'very low'
       WHEN abs(compound) * 100 > 20 AND abs(compound) * 100 <= 40 THEN 'low'
       WHEN abs(compound) * 100 > 40 AND abs(compound) * 100 <= 60 THEN 'medium'
       WHEN abs(compound) * 100 > 60 AND abs(compound) * 100 <= 80 THEN 'high'
       WHEN abs(compound) * 100 > 80 AND abs(compound) * 100 <= 100 THEN 'very high' END AS impact_category
FROM cur
