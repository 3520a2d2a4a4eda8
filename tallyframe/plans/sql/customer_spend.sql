WITH n AS (SELECT cust_id, max(first_name) AS name FROM custs GROUP BY 1),
t AS (SELECT cust_id, count(amount) AS n, sum(CAST(amount AS DOUBLE)) AS total FROM txns GROUP BY 1)
SELECT cust_id, coalesce(n.name, '') AS name, coalesce(t.n, 0) AS n, coalesce(t.total, 0.0) AS total
FROM n FULL JOIN t USING (cust_id)
