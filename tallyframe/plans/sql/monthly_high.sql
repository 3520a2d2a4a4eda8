SELECT stock_symbol AS symbol, substr(trade_date, 1, 7) AS year_month, greatest(coalesce(max(CASE WHEN NOT isnan(high) THEN high END), 0.0), 0.0) AS max_high
FROM quotes WHERE stock_symbol <> 'stock_symbol' GROUP BY 1, 2
