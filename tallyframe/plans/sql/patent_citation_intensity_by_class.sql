WITH cl AS (
  SELECT k AS nclass, list(title ORDER BY line_no DESC)[1] AS title
  FROM (SELECT CASE WHEN regexp_full_match(nclass, '[+-]?[0-9]+') THEN TRY_CAST(nclass AS INTEGER) END AS k, title, line_no
        FROM patent_classes) WHERE k IS NOT NULL GROUP BY k),
dp AS (SELECT DISTINCT patent, grant_date, nclass, creceive, cmade FROM patents)
SELECT cl.nclass, CAST(floor(year(dp.grant_date) / 10) * 10 AS INTEGER) AS decade, cl.title, count(*) AS n_patents,
       avg(dp.creceive) AS avg_creceive, avg(dp.cmade) AS avg_cmade
FROM dp JOIN cl ON CASE WHEN regexp_full_match(dp.nclass, '[+-]?[0-9]+') THEN TRY_CAST(dp.nclass AS INTEGER) END = cl.nclass
GROUP BY 1, 2, 3
