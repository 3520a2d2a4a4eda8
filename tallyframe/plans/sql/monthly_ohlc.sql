WITH bars AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY exchange, stock_symbol, trade_date
      ORDER BY close DESC NULLS LAST, volume DESC NULLS LAST, high DESC NULLS LAST,
               open DESC NULLS LAST, low DESC NULLS LAST, adj_close DESC NULLS LAST) AS rn
    FROM quotes WHERE stock_symbol <> 'stock_symbol' AND trade_date IS NOT NULL)
  WHERE rn = 1)
SELECT exchange, stock_symbol, substr(trade_date, 1, 7) AS year_month,
       list(open ORDER BY trade_date)[1] AS open,
       max(CASE WHEN NOT isnan(high) THEN high END) AS high,
       min(CASE WHEN NOT isnan(low) THEN low END) AS low,
       list(close ORDER BY trade_date DESC)[1] AS close,
       CAST(sum(volume) AS BIGINT) AS volume, count(*) AS n_days
FROM bars GROUP BY 1, 2, 3
