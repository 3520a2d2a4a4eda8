WITH al AS (
  SELECT k AS assignee, max(company) AS company, count(*) AS n_lines
  FROM (SELECT CASE WHEN regexp_full_match(assignee, '[+-]?[0-9]+') THEN TRY_CAST(assignee AS INTEGER) END AS k, company FROM assignees) WHERE k IS NOT NULL GROUP BY k)
SELECT p.patent, coalesce(al.company, '') AS company
FROM patents p LEFT JOIN al ON CASE WHEN regexp_full_match(p.assignee, '[+-]?[0-9]+') THEN TRY_CAST(p.assignee AS INTEGER) END = al.assignee
WHERE CASE WHEN regexp_full_match(p.assignee, '[+-]?[0-9]+') THEN TRY_CAST(p.assignee AS INTEGER) END IS NOT NULL
