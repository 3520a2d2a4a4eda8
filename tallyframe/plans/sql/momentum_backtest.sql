WITH bars AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY exchange, stock_symbol, trade_date
      ORDER BY close DESC NULLS LAST, volume DESC NULLS LAST, high DESC NULLS LAST,
               open DESC NULLS LAST, low DESC NULLS LAST, adj_close DESC NULLS LAST) AS rn
    FROM quotes WHERE stock_symbol <> 'stock_symbol' AND trade_date IS NOT NULL)
  WHERE rn = 1),
closes AS (
  SELECT exchange, stock_symbol, substr(trade_date, 1, 7) AS year_month, arg_max(coalesce(close, 'NaN'), trade_date) AS close
  FROM bars GROUP BY ALL),
prices AS (
  SELECT exchange, stock_symbol, CAST(year_month || '-01' AS DATE) AS month, close
  FROM closes WHERE regexp_full_match(year_month, '[0-9]{4}-(0[1-9]|1[0-2])') AND close > 0 AND isfinite(close)),
ranked AS (
  SELECT m.month, row_number() OVER (PARTITION BY m.month ORDER BY a.close / b.close DESC, a.stock_symbol, a.exchange) AS place,
         count(*) OVER (PARTITION BY m.month) AS n_ranked, coalesce(c.close / a.close - 1, 0) AS ret
  FROM (SELECT DISTINCT month FROM prices) m
  JOIN prices a ON a.month = m.month - INTERVAL 1 MONTH
  JOIN prices b ON b.month = m.month - INTERVAL 13 MONTH AND b.exchange = a.exchange AND b.stock_symbol = a.stock_symbol
  LEFT JOIN prices c ON c.month = m.month AND c.exchange = a.exchange AND c.stock_symbol = a.stock_symbol),
months AS (
  SELECT month, n_ranked, count(*) FILTER (place <= ceil(n_ranked / 10)) AS n_held,
         avg(ret) FILTER (place <= ceil(n_ranked / 10)) AS ret_held, avg(ret) AS ret_all
  FROM ranked GROUP BY 1, 2)
SELECT strftime(month, '%Y-%m') AS year_month, n_ranked, n_held, ret_held, ret_all,
       product(1 + ret_held) OVER (ORDER BY month) AS growth_held, product(1 + ret_all) OVER (ORDER BY month) AS growth_all
FROM months
