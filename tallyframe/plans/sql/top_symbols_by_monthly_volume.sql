WITH bars AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY exchange, stock_symbol, trade_date
      ORDER BY close DESC NULLS LAST, volume DESC NULLS LAST, high DESC NULLS LAST,
               open DESC NULLS LAST, low DESC NULLS LAST, adj_close DESC NULLS LAST) AS rn
    FROM quotes WHERE stock_symbol <> 'stock_symbol' AND trade_date IS NOT NULL)
  WHERE rn = 1),
m AS (
  SELECT substr(trade_date, 1, 7) AS year_month, exchange, stock_symbol, CAST(sum(volume) AS BIGINT) AS volume
  FROM bars GROUP BY 1, 2, 3 HAVING sum(volume) IS NOT NULL),
r AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY year_month ORDER BY volume DESC, stock_symbol, exchange) AS INTEGER) AS rank FROM m)
SELECT year_month, rank, exchange, stock_symbol, volume FROM r WHERE rank <= 10
