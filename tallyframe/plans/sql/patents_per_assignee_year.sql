SELECT CASE WHEN regexp_full_match(assignee, '[+-]?[0-9]+') THEN TRY_CAST(assignee AS INTEGER) END AS assignee, CAST(year(grant_date) AS INTEGER) AS year, count(DISTINCT patent) AS n_patents
FROM patents WHERE CASE WHEN regexp_full_match(assignee, '[+-]?[0-9]+') THEN TRY_CAST(assignee AS INTEGER) END IS NOT NULL GROUP BY 1, 2
