WITH v AS (
  SELECT exchange, stock_symbol, trade_date, open, high, low, close, volume, adj_close, count(*) AS copies
  FROM quotes WHERE stock_symbol <> 'stock_symbol' AND trade_date IS NOT NULL GROUP BY ALL)
SELECT exchange, stock_symbol, trade_date, CAST(sum(copies) AS BIGINT) AS n_rows, count(*) AS n_versions
FROM v GROUP BY 1, 2, 3 HAVING count(*) >= 2
