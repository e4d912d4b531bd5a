-- Alphabetical indices of labels and impact categories.
WITH cur AS (SELECT * FROM news_articles QUALIFY row_number() OVER (PARTITION BY news_id ORDER BY revision DESC) = 1),
l AS (SELECT news_id,
  coalesce(CASE WHEN upper(trim(sentiment)) IN ('POSITIVE','NEUTRAL','NEGATIVE') THEN upper(trim(sentiment)) END,
           CASE WHEN compound > 0.05 THEN 'POSITIVE' WHEN compound < -0.05 THEN 'NEGATIVE' ELSE 'NEUTRAL' END) AS label,
  CASE WHEN abs(compound) * 100 > 0 AND abs(compound) * 100 <= 20 THEN 'very low'
       WHEN abs(compound) * 100 > 20 AND abs(compound) * 100 <= 40 THEN 'low'
       WHEN abs(compound) * 100 > 40 AND abs(compound) * 100 <= 60 THEN 'medium'
       WHEN abs(compound) * 100 > 60 AND abs(compound) * 100 <= 80 THEN 'high'
       WHEN abs(compound) * 100 > 80 AND abs(compound) * 100 <= 100 THEN 'very high' END AS impact_category
  FROM cur)
SELECT news_id, label, CAST(list_position(['NEGATIVE','NEUTRAL','POSITIVE'], label) - 1 AS INTEGER) AS sentiment_index,
  impact_category, CAST(list_position(['high','low','medium','very high','very low'], impact_category) - 1 AS INTEGER) AS impact_index
FROM l
