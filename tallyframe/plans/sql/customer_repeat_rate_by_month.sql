WITH a AS (
  SELECT DISTINCT cust_id, CAST(date_trunc('month', txn_ts) AS DATE) AS month FROM txns WHERE amount IS NOT NULL),
f AS (
  SELECT a.month, CASE WHEN EXISTS (SELECT 1 FROM a b WHERE b.cust_id = a.cust_id AND b.month = a.month - INTERVAL 1 MONTH) THEN 1 ELSE 0 END AS r
  FROM a)
SELECT strftime(month, '%Y-%m') AS month, count(*) AS n_customers, CAST(sum(r) AS BIGINT) AS n_repeat, sum(r) / count(*) AS share
FROM f GROUP BY month
