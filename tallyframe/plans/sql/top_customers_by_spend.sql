WITH dt AS (SELECT DISTINCT * FROM txns),
t AS (SELECT cust_id, count(*) AS n, sum(CAST(amount AS DOUBLE)) AS total FROM dt WHERE amount IS NOT NULL GROUP BY 1),
r AS (SELECT *, CAST(row_number() OVER (ORDER BY total DESC, cust_id) AS INTEGER) AS rank FROM t),
n AS (SELECT cust_id, max(first_name) AS name FROM custs GROUP BY 1)
SELECT r.rank, r.cust_id, coalesce(n.name, '') AS name, r.n, r.total FROM r LEFT JOIN n USING (cust_id) WHERE r.rank <= 10
