WITH dp AS (SELECT DISTINCT * FROM patents)
SELECT CAST(year(grant_date) AS INTEGER) AS year, count(*) AS n_patents, count(CASE WHEN asscode = 1 THEN 1 END) AS n_unassigned,
       count(CASE WHEN asscode = 1 THEN 1 END) / count(*) AS share
FROM dp GROUP BY 1
