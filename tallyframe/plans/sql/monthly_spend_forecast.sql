WITH dt AS (SELECT DISTINCT txn_id, category, txn_ts, amount FROM txns WHERE amount IS NOT NULL),
m AS (
  SELECT category, CAST(date_trunc('month', txn_ts) AS DATE) AS month, sum(CAST(amount AS DOUBLE)) AS total
  FROM dt GROUP BY 1, 2),
f AS (
  SELECT category, count(*) AS n_months, max(month) AS last_month, arg_max(total, month) AS last_total,
         coalesce(regr_slope(total, x), 0) AS slope, regr_intercept(total, x) AS intercept, avg(total) AS mean_total
  FROM (SELECT *, (year(month) - 2000) * 12 + month(month) - 1 AS x FROM m)
  GROUP BY 1)
SELECT category, CAST(last_month + INTERVAL 1 MONTH AS DATE) AS forecast_month,
       CASE WHEN n_months > 1 THEN intercept + slope * ((year(CAST(last_month + INTERVAL 1 MONTH AS DATE)) - 2000) * 12 + month(CAST(last_month + INTERVAL 1 MONTH AS DATE)) - 1) ELSE mean_total END AS forecast_total,
       last_month, last_total, n_months, slope
FROM f
