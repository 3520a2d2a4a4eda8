WITH dp AS (SELECT DISTINCT * FROM patents)
SELECT cat, count(*) AS n_patents, avg(claims) AS avg_claims, avg(cmade) AS avg_cmade, avg(creceive) AS avg_creceive
FROM dp GROUP BY 1
