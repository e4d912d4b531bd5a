-- Upper-case ticker-like words minus common words, plus the supplied ticker.
WITH cur AS (SELECT * FROM news_articles QUALIFY row_number() OVER (PARTITION BY news_id ORDER BY revision DESC) = 1),
w AS (
  SELECT news_id, upper(trim(symbol)) AS sup,
    list_filter(regexp_extract_all(coalesce(title, '') || ' ' || coalesce(content, ''), '[\p{L}\p{N}_]+'),
      lambda x: regexp_full_match(x, '[A-Z]{1,5}') AND NOT list_contains(['A','I','AM','PM','CEO','CFO','CTO','COO','THE','FOR','AND','OR','IT','IS','BE'], x)) AS s
  FROM cur
)
SELECT news_id, CASE WHEN sup IS NULL OR sup = '' OR list_contains(s, sup) THEN s ELSE list_append(s, sup) END AS extracted_symbols FROM w
