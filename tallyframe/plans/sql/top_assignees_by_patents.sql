WITH al AS (
  SELECT k AS assignee, max(company) AS company, count(*) AS n_lines
  FROM (SELECT CASE WHEN regexp_full_match(assignee, '[+-]?[0-9]+') THEN TRY_CAST(assignee AS INTEGER) END AS k, company FROM assignees) WHERE k IS NOT NULL GROUP BY k),
c AS (
  SELECT CASE WHEN regexp_full_match(assignee, '[+-]?[0-9]+') THEN TRY_CAST(assignee AS INTEGER) END AS assignee, count(DISTINCT patent) AS n_patents
  FROM patents WHERE CASE WHEN regexp_full_match(assignee, '[+-]?[0-9]+') THEN TRY_CAST(assignee AS INTEGER) END IS NOT NULL GROUP BY 1),
r AS (SELECT *, CAST(row_number() OVER (ORDER BY n_patents DESC, assignee) AS INTEGER) AS rank FROM c)
SELECT r.rank, r.assignee, coalesce(al.company, '') AS company, r.n_patents
FROM r LEFT JOIN al USING (assignee) WHERE r.rank <= 20
