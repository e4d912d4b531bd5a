-- First 80% of current articles by arrival train, the rest validate.
WITH cur AS (SELECT * FROM news_articles QUALIFY row_number() OVER (PARTITION BY news_id ORDER BY revision DESC) = 1)
SELECT news_id, CASE WHEN row_number() OVER (ORDER BY ingested_at, news_id) <= floor(0.8 * count(*) OVER ()) THEN 'train' ELSE 'validation' END AS split FROM cur
