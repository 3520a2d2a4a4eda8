WITH dt AS (SELECT DISTINCT * FROM txns)
SELECT cust_id, count(*) AS n_txns, coalesce(sum(CAST(amount AS DOUBLE)), 0.0) AS total, min(txn_ts) AS first_ts, max(txn_ts) AS last_ts
FROM dt WHERE cust_id NOT IN (SELECT cust_id FROM custs) GROUP BY 1
