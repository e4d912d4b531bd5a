-- Parsed publication date and calendar parts; unparsable dates dropped.
WITH cur AS (SELECT * FROM news_articles QUALIFY row_number() OVER (PARTITION BY news_id ORDER BY revision DESC) = 1),
d AS (SELECT news_id, coalesce(try_strptime(trim(date), '%Y-%m-%d')::DATE, try_strptime(trim(date), '%Y-%m-%dT%H:%M:%SZ')::DATE, try_strptime(trim(date), '%m/%d/%Y')::DATE, try_strptime(lower(trim(date)), '%B %d, %Y')::DATE) AS published_date FROM cur)
SELECT news_id, published_date,
  CAST(year(published_date) AS INTEGER) AS year, CAST(month(published_date) AS INTEGER) AS month,
  CAST(day(published_date) AS INTEGER) AS day, CAST(isodow(published_date) - 1 AS INTEGER) AS day_of_week,
  CAST(CASE WHEN isodow(published_date) >= 6 THEN 1 ELSE 0 END AS INTEGER) AS is_weekend,
  CAST(quarter(published_date) AS INTEGER) AS quarter
FROM d WHERE published_date IS NOT NULL
