WITH cl AS (
  SELECT k AS nclass, list(title ORDER BY line_no DESC)[1] AS title, CAST(max(line_no) AS INTEGER) AS line_no, count(*) AS n_lines
  FROM (SELECT CASE WHEN regexp_full_match(nclass, '[+-]?[0-9]+') THEN TRY_CAST(nclass AS INTEGER) END AS k, title, line_no FROM patent_classes) WHERE k IS NOT NULL GROUP BY k), al AS (
  SELECT k AS assignee, max(company) AS company, count(*) AS n_lines
  FROM (SELECT CASE WHEN regexp_full_match(assignee, '[+-]?[0-9]+') THEN TRY_CAST(assignee AS INTEGER) END AS k, company FROM assignees) WHERE k IS NOT NULL GROUP BY k), dp AS (SELECT DISTINCT * FROM patents)
SELECT dp.patent, dp.grant_year, dp.country, dp.nclass, CASE WHEN regexp_full_match(dp.nclass, '[+-]?[0-9]+') THEN TRY_CAST(dp.nclass AS INTEGER) END AS nclass_key, cl.title,
       dp.assignee, CASE WHEN regexp_full_match(dp.assignee, '[+-]?[0-9]+') THEN TRY_CAST(dp.assignee AS INTEGER) END AS assignee_key, al.company
FROM dp LEFT JOIN cl ON CASE WHEN regexp_full_match(dp.nclass, '[+-]?[0-9]+') THEN TRY_CAST(dp.nclass AS INTEGER) END = cl.nclass
        LEFT JOIN al ON CASE WHEN regexp_full_match(dp.assignee, '[+-]?[0-9]+') THEN TRY_CAST(dp.assignee AS INTEGER) END = al.assignee
