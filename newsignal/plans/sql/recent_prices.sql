-- Distinct closes in the 30 days up to 2024-12-31.
SELECT DISTINCT symbol, trade_date, close FROM daily_prices
WHERE trade_date > DATE '2024-12-31' - INTERVAL 30 DAY AND trade_date <= DATE '2024-12-31'
