WITH baskets AS (
  SELECT DISTINCT cust_id, CAST(txn_ts AS DATE) AS day, product FROM txns WHERE amount > 0 AND NOT isnan(amount)),
total AS (SELECT count(*) AS n FROM (SELECT DISTINCT cust_id, day FROM baskets)),
own AS (SELECT product, count(*) AS n FROM baskets GROUP BY 1),
pairs AS (
  SELECT a.product, b.product AS other, count(*) AS n_both
  FROM baskets a JOIN baskets b ON a.cust_id = b.cust_id AND a.day = b.day AND a.product <> b.product GROUP BY 1, 2)
SELECT p.product, p.other, n_both, a.n AS n_product, b.n AS n_other, n_both / total.n AS support,
       n_both / a.n AS confidence, n_both * total.n / (a.n * b.n) AS lift
FROM pairs p JOIN own a ON a.product = p.product JOIN own b ON b.product = p.other, total
