WITH d AS (
  SELECT file_name, line_no, line,
         regexp_replace(regexp_replace(line, '\r$', ''), ',+$', '') AS body
  FROM quote_drops),
f AS (
  SELECT file_name, line_no, line, CASE WHEN body = '' THEN CAST([] AS VARCHAR[]) ELSE string_split(body, ',') END AS f
  FROM d),
c AS (
  SELECT *,
    len(f) >= 2 AND f[2] = 'stock_symbol' AS is_header,
    len(f) >= 8
      AND regexp_full_match(f[3], '[0-9]{4}-[0-9]{2}-[0-9]{2}')
      AND TRY_CAST(f[3] AS DATE) IS NOT NULL
      AND strftime(TRY_CAST(f[3] AS DATE), '%Y-%m-%d') = f[3] AS date_ok,
    len(f) >= 8
      AND regexp_full_match(f[4], '[+-]?[0-9]+(\.[0-9]+)?') AND regexp_full_match(f[5], '[+-]?[0-9]+(\.[0-9]+)?')
      AND regexp_full_match(f[6], '[+-]?[0-9]+(\.[0-9]+)?') AND regexp_full_match(f[7], '[+-]?[0-9]+(\.[0-9]+)?')
      AND (len(f) < 9 OR regexp_full_match(f[9], '[+-]?[0-9]+(\.[0-9]+)?'))
      AND regexp_full_match(f[8], '[0-9]+') AND TRY_CAST(f[8] AS BIGINT) IS NOT NULL AS numbers_ok
  FROM f),
r AS (
  SELECT *, CASE WHEN len(f) = 0 THEN 'blank' WHEN len(f) < 8 THEN 'short' WHEN NOT date_ok THEN 'bad_date'
                 WHEN NOT numbers_ok THEN 'bad_number' END AS reason
  FROM c WHERE NOT is_header),
ok AS (
  SELECT file_name, line_no, f[1] AS exchange, f[2] AS stock_symbol, CAST(f[3] AS DATE) AS trade_date,
         CAST(f[4] AS DOUBLE) AS open, CAST(f[5] AS DOUBLE) AS high, CAST(f[6] AS DOUBLE) AS low,
         CAST(f[7] AS DOUBLE) AS close, CAST(f[8] AS BIGINT) AS volume,
         CASE WHEN len(f) >= 9 THEN CAST(f[9] AS DOUBLE) END AS adj_close
  FROM r WHERE reason IS NULL)
SELECT * FROM ok
