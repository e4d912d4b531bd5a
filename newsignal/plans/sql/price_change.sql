-- Latest close and change over the 30 days up to 2024-12-31.
WITH b AS (
  SELECT DISTINCT symbol, trade_date, close FROM daily_prices
  WHERE close IS NOT NULL AND trade_date > DATE '2024-12-31' - INTERVAL 30 DAY AND trade_date <= DATE '2024-12-31'
), p AS (SELECT symbol, arg_max(close, trade_date) AS current_price, arg_min(close, trade_date) AS first_price FROM b GROUP BY symbol)
SELECT symbol, current_price, first_price,
  CASE WHEN first_price = 0 THEN NULL ELSE (current_price - first_price) / first_price * 100 END AS price_change_pct FROM p
