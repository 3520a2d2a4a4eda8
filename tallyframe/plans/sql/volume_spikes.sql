WITH bars AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY exchange, stock_symbol, trade_date
      ORDER BY close DESC NULLS LAST, volume DESC NULLS LAST, high DESC NULLS LAST,
               open DESC NULLS LAST, low DESC NULLS LAST, adj_close DESC NULLS LAST) AS rn
    FROM quotes WHERE stock_symbol <> 'stock_symbol' AND trade_date IS NOT NULL)
  WHERE rn = 1),
w AS (
  SELECT exchange, stock_symbol, trade_date, volume,
         avg(volume) OVER p AS avg_prev, count(volume) OVER p AS n_prev
  FROM bars WINDOW p AS (PARTITION BY exchange, stock_symbol ORDER BY trade_date ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING))
SELECT exchange, stock_symbol, trade_date, volume, avg_prev, CASE WHEN avg_prev <> 0 THEN volume / avg_prev END AS ratio
FROM w WHERE volume IS NOT NULL AND n_prev >= 5 AND volume > 3 * avg_prev
