SELECT CAST(txn_ts AS DATE) AS day, category, count(*) AS n, sum(CAST(amount AS DOUBLE)) AS total
FROM (SELECT DISTINCT * FROM txns) WHERE amount IS NOT NULL GROUP BY 1, 2
