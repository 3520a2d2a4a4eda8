SELECT state, date_trunc('hour', txn_ts) AS window_start, count(*) AS n, sum(CAST(amount AS DOUBLE)) AS total
FROM (SELECT DISTINCT * FROM txns)
WHERE amount IS NOT NULL AND loaded_at <= txn_ts + INTERVAL 24 HOUR GROUP BY 1, 2
