WITH bars AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY exchange, stock_symbol, trade_date
      ORDER BY close DESC NULLS LAST, volume DESC NULLS LAST, high DESC NULLS LAST,
               open DESC NULLS LAST, low DESC NULLS LAST, adj_close DESC NULLS LAST) AS rn
    FROM quotes WHERE stock_symbol <> 'stock_symbol' AND trade_date IS NOT NULL)
  WHERE rn = 1)
SELECT exchange, stock_symbol, trade_date, CAST(count(*) OVER w AS INTEGER) AS n_bars,
       avg(CASE WHEN NOT isnan(close) THEN close END) OVER w AS avg_close
FROM bars WINDOW w AS (PARTITION BY exchange, stock_symbol ORDER BY trade_date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW)
