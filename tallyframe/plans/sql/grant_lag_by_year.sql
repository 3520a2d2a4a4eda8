WITH dp AS (SELECT DISTINCT * FROM patents)
SELECT CAST(year(grant_date) AS INTEGER) AS year, count(*) AS n_patents, count(app_year) AS n_with_app,
       avg(year(grant_date) - app_year) AS avg_lag, CAST(max(year(grant_date) - app_year) AS INTEGER) AS max_lag
FROM dp GROUP BY 1
