WITH t AS (
  SELECT DISTINCT txn_id, category, strftime(txn_ts, '%Y-%m') AS spend_month, strftime(loaded_at, '%Y-%m') AS known_month,
         CAST(amount AS DOUBLE) AS amount
  FROM txns WHERE amount IS NOT NULL AND NOT isnan(amount)),
months AS (SELECT DISTINCT category, spend_month, known_month FROM t)
SELECT m.category, m.spend_month, m.known_month,
       count(*) FILTER (t.known_month = m.known_month) AS n_new, sum(amount) FILTER (t.known_month = m.known_month) AS total_new,
       count(*) FILTER (t.known_month <= m.known_month) AS n, sum(amount) FILTER (t.known_month <= m.known_month) AS total,
       count(*) FILTER (t.known_month <= m.known_month) / count(*) AS share_known
FROM months m JOIN t ON t.category = m.category AND t.spend_month = m.spend_month
GROUP BY 1, 2, 3
