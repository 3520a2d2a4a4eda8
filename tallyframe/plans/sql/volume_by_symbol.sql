SELECT stock_symbol AS symbol, CAST(sum(volume) AS BIGINT) AS total_volume
FROM quotes WHERE stock_symbol <> 'stock_symbol' GROUP BY 1
