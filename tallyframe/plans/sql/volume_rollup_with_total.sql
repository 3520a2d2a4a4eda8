WITH q AS (
  SELECT stock_symbol AS symbol, substr(trade_date, 1, 4) AS year, substr(trade_date, 1, 7) AS year_month, volume
  FROM quotes WHERE stock_symbol <> 'stock_symbol' AND trade_date IS NOT NULL)
SELECT CAST(grouping(symbol) + grouping(year) + grouping(year_month) AS INTEGER) AS level, symbol, year, year_month,
       CAST(sum(volume) AS BIGINT) AS total_volume
FROM q GROUP BY ROLLUP (symbol, year, year_month)
