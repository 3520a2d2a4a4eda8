SELECT postate, CAST(year(grant_date) AS INTEGER) AS year, count(DISTINCT patent) AS n_patents
FROM patents WHERE country = 'US' GROUP BY 1, 2
