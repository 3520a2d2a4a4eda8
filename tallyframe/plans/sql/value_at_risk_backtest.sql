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
  FROM bars WINDOW w AS (PARTITION BY exchange, stock_symbol ORDER BY trade_date)),
latest AS (
  SELECT *, row_number() OVER w AS n, list_sort(list(ret) OVER (w ROWS BETWEEN 249 PRECEDING AND CURRENT ROW)) AS recent
  FROM rets WHERE isfinite(ret) WINDOW w AS (PARTITION BY exchange, stock_symbol ORDER BY trade_date)),
limits AS (SELECT *, CASE WHEN n >= 20 THEN recent[CAST(ceil(len(recent) / 20) AS INTEGER)] END AS next_limit FROM latest),
tested AS (SELECT *, lag(next_limit) OVER (PARTITION BY exchange, stock_symbol ORDER BY trade_date) AS old FROM limits)
SELECT exchange, stock_symbol, count(old) AS n_tested, count(*) FILTER (ret < old) AS n_breaches,
       CASE WHEN count(old) > 0 THEN count(*) FILTER (ret < old) / count(old) END AS breach_share,
       min(ret) FILTER (ret < old) AS worst_breach, arg_max(next_limit, trade_date) AS next_limit
FROM tested GROUP BY 1, 2 HAVING max(n) >= 20
