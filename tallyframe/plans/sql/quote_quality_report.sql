WITH v AS (
  SELECT exchange, stock_symbol, trade_date, open, high, low, close, volume, adj_close, count(*) AS copies
  FROM quotes WHERE stock_symbol <> 'stock_symbol' GROUP BY ALL),
k AS (
  SELECT stock_symbol, exchange, trade_date, count(*) AS n_versions FROM v GROUP BY 1, 2, 3),
r AS (
  SELECT stock_symbol, count(*) AS n_rows,
         count(CASE WHEN trade_date IS NULL THEN 1 END) AS n_null_date,
         count(CASE WHEN high IS NULL THEN 1 END) AS n_null_high,
         count(CASE WHEN isnan(high) THEN 1 END) AS n_nan_high,
         count(CASE WHEN high < 0 THEN 1 END) AS n_negative_high,
         count(CASE WHEN volume IS NULL THEN 1 END) AS n_null_volume,
         count(CASE WHEN NOT isnan(high) AND NOT isnan(low) AND high < low THEN 1 END) AS n_high_below_low
  FROM quotes WHERE stock_symbol <> 'stock_symbol' GROUP BY 1)
SELECT r.stock_symbol, r.n_rows,
       r.n_rows - (SELECT count(*) FROM v WHERE v.stock_symbol = r.stock_symbol) AS n_repeats,
       (SELECT count(*) FROM k WHERE k.stock_symbol = r.stock_symbol AND k.n_versions >= 2) AS n_conflict_keys,
       n_null_date, n_null_high, n_nan_high, n_negative_high, n_null_volume, n_high_below_low
FROM r
