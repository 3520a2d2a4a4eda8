WITH bars AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY exchange, stock_symbol, trade_date
      ORDER BY close DESC NULLS LAST, volume DESC NULLS LAST, high DESC NULLS LAST,
               open DESC NULLS LAST, low DESC NULLS LAST, adj_close DESC NULLS LAST) AS rn
    FROM quotes WHERE stock_symbol <> 'stock_symbol' AND trade_date IS NOT NULL)
  WHERE rn = 1),
d AS (SELECT exchange, stock_symbol, trade_date, TRY_CAST(trade_date AS DATE) AS day FROM bars WHERE TRY_CAST(trade_date AS DATE) IS NOT NULL),
g AS (SELECT *, CAST(day - lag(day) OVER (PARTITION BY exchange, stock_symbol ORDER BY trade_date) AS INTEGER) AS gap FROM d)
SELECT exchange, stock_symbol, count(*) AS n_bars, max(gap) AS max_gap_days,
       arg_min(trade_date, (-gap, trade_date)) FILTER (WHERE gap IS NOT NULL) AS max_gap_end,
       count(*) FILTER (WHERE gap > 4) AS n_long_gaps
FROM g GROUP BY 1, 2
