-- Substring counts of seventeen financial terms in the lower-cased raw body.
WITH cur AS (SELECT * FROM news_articles QUALIFY row_number() OVER (PARTITION BY news_id ORDER BY revision DESC) = 1)
SELECT news_id, CAST((length(lower(coalesce(content,''))) - length(replace(lower(coalesce(content,'')), 'profit', ''))) / 6 AS INTEGER) AS profit_count, CAST((length(lower(coalesce(content,''))) - length(replace(lower(coalesce(content,'')), 'loss', ''))) / 4 AS INTEGER) AS loss_count, CAST((length(lower(coalesce(content,''))) - length(replace(lower(coalesce(content,'')), 'revenue', ''))) / 7 AS INTEGER) AS revenue_count, CAST((length(lower(coalesce(content,''))) - length(replace(lower(coalesce(content,'')), 'earnings', ''))) / 8 AS INTEGER) AS earnings_count, CAST((length(lower(coalesce(content,''))) - length(replace(lower(coalesce(content,'')), 'dividend', ''))) / 8 AS INTEGER) AS dividend_count, CAST((length(lower(coalesce(content,''))) - length(replace(lower(coalesce(content,'')), 'stock', ''))) / 5 AS INTEGER) AS stock_count, CAST((length(lower(coalesce(content,''))) - length(replace(lower(coalesce(content,'')), 'share', ''))) / 5 AS INTEGER) AS share_count, CAST((length(lower(coalesce(content,''))) - length(replace(lower(coalesce(content,'')), 'market', ''))) / 6 AS INTEGER) AS market_count, CAST((length(lower(coalesce(content,''))) - length(replace(lower(coalesce(content,'')), 'investor', ''))) / 8 AS INTEGER) AS investor_count, CAST((length(lower(coalesce(content,''))) - length(replace(lower(coalesce(content,'')), 'trading', ''))) / 7 AS INTEGER) AS trading_count, CAST((length(lower(coalesce(content,''))) - length(replace(lower(coalesce(content,'')), 'growth', ''))) / 6 AS INTEGER) AS growth_count, CAST((length(lower(coalesce(content,''))) - length(replace(lower(coalesce(content,'')), 'decline', ''))) / 7 AS INTEGER) AS decline_count, CAST((length(lower(coalesce(content,''))) - length(replace(lower(coalesce(content,'')), 'increase', ''))) / 8 AS INTEGER) AS increase_count, CAST((length(lower(coalesce(content,''))) - length(replace(lower(coalesce(content,'')), 'decrease', ''))) / 8 AS INTEGER) AS decrease_count, CAST((length(lower(coalesce(content,''))) - length(replace(lower(coalesce(content,'')), 'quarterly', ''))) / 9 AS INTEGER) AS quarterly_count, CAST((length(lower(coalesce(content,''))) - length(replace(lower(coalesce(content,'')), 'annual', ''))) / 6 AS INTEGER) AS annual_count, CAST((length(lower(coalesce(content,''))) - length(replace(lower(coalesce(content,'')), 'fiscal', ''))) / 6 AS INTEGER) AS fiscal_count, CAST(0 + CAST((length(lower(coalesce(content,''))) - length(replace(lower(coalesce(content,'')), 'profit', ''))) / 6 AS INTEGER) + CAST((length(lower(coalesce(content,''))) - length(replace(lower(coalesce(content,'')), 'loss', ''))) / 4 AS INTEGER) + CAST((length(lower(coalesce(content,''))) - length(replace(lower(coalesce(content,'')), 'revenue', ''))) / 7 AS INTEGER) + CAST((length(lower(coalesce(content,''))) - length(replace(lower(coalesce(content,'')), 'earnings', ''))) / 8 AS INTEGER) + CAST((length(lower(coalesce(content,''))) - length(replace(lower(coalesce(content,'')), 'dividend', ''))) / 8 AS INTEGER) + CAST((length(lower(coalesce(content,''))) - length(replace(lower(coalesce(content,'')), 'stock', ''))) / 5 AS INTEGER) + CAST((length(lower(coalesce(content,''))) - length(replace(lower(coalesce(content,'')), 'share', ''))) / 5 AS INTEGER) + CAST((length(lower(coalesce(content,''))) - length(replace(lower(coalesce(content,'')), 'market', ''))) / 6 AS INTEGER) + CAST((length(lower(coalesce(content,''))) - length(replace(lower(coalesce(content,'')), 'investor', ''))) / 8 AS INTEGER) + CAST((length(lower(coalesce(content,''))) - length(replace(lower(coalesce(content,'')), 'trading', ''))) / 7 AS INTEGER) + CAST((length(lower(coalesce(content,''))) - length(replace(lower(coalesce(content,'')), 'growth', ''))) / 6 AS INTEGER) + CAST((length(lower(coalesce(content,''))) - length(replace(lower(coalesce(content,'')), 'decline', ''))) / 7 AS INTEGER) + CAST((length(lower(coalesce(content,''))) - length(replace(lower(coalesce(content,'')), 'increase', ''))) / 8 AS INTEGER) + CAST((length(lower(coalesce(content,''))) - length(replace(lower(coalesce(content,'')), 'decrease', ''))) / 8 AS INTEGER) + CAST((length(lower(coalesce(content,''))) - length(replace(lower(coalesce(content,'')), 'quarterly', ''))) / 9 AS INTEGER) + CAST((length(lower(coalesce(content,''))) - length(replace(lower(coalesce(content,'')), 'annual', ''))) / 6 AS INTEGER) + CAST((length(lower(coalesce(content,''))) - length(replace(lower(coalesce(content,'')), 'fiscal', ''))) / 6 AS INTEGER) AS INTEGER) AS financial_terms_count FROM cur
