WITH bars AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY exchange, stock_symbol, trade_date
      ORDER BY close DESC NULLS LAST, volume DESC NULLS LAST, high DESC NULLS LAST,
               open DESC NULLS LAST, low DESC NULLS LAST, adj_close DESC NULLS LAST) AS rn
    FROM quotes WHERE stock_symbol <> 'stock_symbol' AND trade_date IS NOT NULL)
  WHERE rn = 1)
SELECT exchange, stock_symbol, min(trade_date) AS first_date, max(trade_date) AS last_date, count(*) AS n_days,
       list(close ORDER BY trade_date)[1] AS first_close, list(close ORDER BY trade_date DESC)[1] AS last_close
FROM bars GROUP BY 1, 2
