WITH c AS (
  SELECT CAST(year(grant_date) AS INTEGER) AS year, country, count(DISTINCT patent) AS n_patents FROM patents GROUP BY 1, 2)
SELECT year, country, n_patents, n_patents / sum(n_patents) OVER (PARTITION BY year) AS share FROM c
