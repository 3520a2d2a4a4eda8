SELECT cust_id, count(*) AS n, sum(CAST(amount AS DOUBLE)) AS total, max(loaded_at) AS last_loaded_at
FROM (SELECT DISTINCT * FROM txns) WHERE amount IS NOT NULL GROUP BY 1
