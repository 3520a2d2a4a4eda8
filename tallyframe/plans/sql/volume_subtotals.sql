SELECT stock_symbol AS symbol, CAST(NULL AS VARCHAR) AS year_month, CAST(sum(volume) AS BIGINT) AS total_volume
FROM quotes WHERE stock_symbol <> 'stock_symbol' GROUP BY 1
UNION ALL
SELECT stock_symbol, substr(trade_date, 1, 7), CAST(sum(volume) AS BIGINT) FROM quotes WHERE stock_symbol <> 'stock_symbol' GROUP BY 1, 2
