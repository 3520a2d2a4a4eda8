WITH listed AS (
  SELECT DISTINCT exchange, stock_symbol, trade_date
  FROM (SELECT exchange, stock_symbol, trade_date FROM quotes UNION ALL SELECT exchange, stock_symbol, trade_date FROM regional_quotes)
  WHERE stock_symbol <> 'stock_symbol' AND trade_date IS NOT NULL)
SELECT a.stock_symbol, a.exchange,
       (SELECT count(DISTINCT exchange) FROM listed b WHERE b.stock_symbol = a.stock_symbol) AS n_exchanges,
       count(*) AS n_days,
       count(*) FILTER (EXISTS (SELECT 1 FROM listed b WHERE b.stock_symbol = a.stock_symbol AND b.trade_date = a.trade_date AND b.exchange <> a.exchange)) AS n_shared_days,
       list(a.trade_date ORDER BY a.trade_date) AS days
FROM listed a GROUP BY 1, 2
HAVING n_exchanges > 1
