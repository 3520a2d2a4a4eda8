WITH dt AS (SELECT DISTINCT * FROM txns)
SELECT state, city, count(*) AS n, sum(CAST(amount AS DOUBLE)) AS total, count(DISTINCT cust_id) AS n_customers
FROM dt WHERE amount IS NOT NULL GROUP BY 1, 2
