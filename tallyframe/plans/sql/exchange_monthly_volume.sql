WITH bars AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY exchange, stock_symbol, trade_date
      ORDER BY close DESC NULLS LAST, volume DESC NULLS LAST, high DESC NULLS LAST,
               open DESC NULLS LAST, low DESC NULLS LAST, adj_close DESC NULLS LAST) AS rn
    FROM quotes WHERE stock_symbol <> 'stock_symbol' AND trade_date IS NOT NULL)
  WHERE rn = 1)
SELECT exchange, substr(trade_date, 1, 7) AS year_month, CAST(sum(volume) AS BIGINT) AS volume,
       count(DISTINCT stock_symbol) AS n_symbols, count(*) AS n_bars
FROM bars GROUP BY 1, 2
