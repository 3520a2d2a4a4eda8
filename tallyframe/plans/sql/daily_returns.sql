WITH bars AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY exchange, stock_symbol, trade_date
      ORDER BY close DESC NULLS LAST, volume DESC NULLS LAST, high DESC NULLS LAST,
               open DESC NULLS LAST, low DESC NULLS LAST, adj_close DESC NULLS LAST) AS rn
    FROM quotes WHERE stock_symbol <> 'stock_symbol' AND trade_date IS NOT NULL)
  WHERE rn = 1),
rets AS (
  SELECT exchange, stock_symbol, trade_date, lag(trade_date) OVER w AS prev_date, close,
         CASE WHEN close IS NOT NULL AND NOT isnan(close) AND lag(close) OVER w IS NOT NULL
                   AND NOT isnan(lag(close) OVER w) AND lag(close) OVER w <> 0
              THEN close / lag(close) OVER w - 1 END AS ret
  FROM bars WINDOW w AS (PARTITION BY exchange, stock_symbol ORDER BY trade_date))
SELECT * FROM rets
