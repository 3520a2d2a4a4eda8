SELECT exchange, stock_symbol, trade_date, open, high, low, close, volume, adj_close, count(*) AS copies
FROM quotes GROUP BY ALL
