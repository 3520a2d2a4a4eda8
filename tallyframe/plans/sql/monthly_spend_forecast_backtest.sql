WITH dt AS (SELECT DISTINCT txn_id, category, txn_ts, amount FROM txns WHERE amount IS NOT NULL),
m AS (
  SELECT category, CAST(date_trunc('month', txn_ts) AS DATE) AS month, sum(CAST(amount AS DOUBLE)) AS total
  FROM dt GROUP BY 1, 2),
lm AS (SELECT category, max(month) AS hidden FROM m GROUP BY 1),
hist AS (SELECT m.* FROM m JOIN lm USING (category) WHERE m.month < lm.hidden),
actual AS (SELECT m.category, m.month AS forecast_month, m.total AS actual_total FROM m JOIN lm USING (category) WHERE m.month = lm.hidden),
f AS (
  SELECT category, count(*) AS n_months, max(month) AS last_month, arg_max(total, month) AS last_total,
         coalesce(regr_slope(total, x), 0) AS slope, regr_intercept(total, x) AS intercept, avg(total) AS mean_total
  FROM (SELECT *, (year(month) - 2000) * 12 + month(month) - 1 AS x,
               row_number() OVER (PARTITION BY category ORDER BY month DESC) AS rn FROM hist)
  WHERE rn <= 12 GROUP BY 1),
j AS (
  SELECT a.category, a.forecast_month, CASE WHEN n_months > 1 THEN intercept + slope * ((year(a.forecast_month) - 2000) * 12 + month(a.forecast_month) - 1) ELSE mean_total END AS forecast_total, a.actual_total
  FROM f JOIN actual a USING (category))
SELECT category, forecast_month, forecast_total, actual_total, abs(forecast_total - actual_total) AS abs_error,
       CASE WHEN actual_total <> 0 THEN abs(forecast_total - actual_total) / abs(actual_total) END AS rel_error
FROM j
