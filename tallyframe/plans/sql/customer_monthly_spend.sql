WITH dt AS (SELECT DISTINCT * FROM txns)
SELECT cust_id, strftime(txn_ts, '%Y-%m') AS month, count(*) AS n, sum(CAST(amount AS DOUBLE)) AS total
FROM dt WHERE amount IS NOT NULL GROUP BY 1, 2
