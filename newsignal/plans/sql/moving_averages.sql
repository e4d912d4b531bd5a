-- Five- and twenty-bar moving averages of close.
WITH b AS (SELECT DISTINCT symbol, trade_date, close FROM daily_prices)
SELECT symbol, trade_date, close,
  CASE WHEN count(*) OVER w5 = 5 AND count(close) OVER w5 = 5 THEN avg(close) OVER w5 END AS ma5,
  CASE WHEN count(*) OVER w20 = 20 AND count(close) OVER w20 = 20 THEN avg(close) OVER w20 END AS ma20
FROM b
WINDOW w5 AS (PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN 4 PRECEDING AND CURRENT ROW),
       w20 AS (PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW)
