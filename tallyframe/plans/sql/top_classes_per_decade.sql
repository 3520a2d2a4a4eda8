WITH cl AS (
  SELECT k AS nclass, list(title ORDER BY line_no DESC)[1] AS title, CAST(max(line_no) AS INTEGER) AS line_no, count(*) AS n_lines
  FROM (SELECT CASE WHEN regexp_full_match(nclass, '[+-]?[0-9]+') THEN TRY_CAST(nclass AS INTEGER) END AS k, title, line_no FROM patent_classes) WHERE k IS NOT NULL GROUP BY k),
m AS (
  SELECT CAST(floor(year(p.grant_date) / 10) * 10 AS INTEGER) AS decade, cl.nclass, cl.title, count(DISTINCT p.patent) AS n_patents
  FROM patents p JOIN cl ON CASE WHEN regexp_full_match(p.nclass, '[+-]?[0-9]+') THEN TRY_CAST(p.nclass AS INTEGER) END = cl.nclass GROUP BY 1, 2, 3),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY decade ORDER BY n_patents DESC, nclass) AS INTEGER) AS rank FROM m)
SELECT decade, rank, nclass, title, n_patents FROM r WHERE rank <= 5
