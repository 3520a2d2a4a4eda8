SELECT CASE WHEN regexp_full_match(assignee, '[+-]?[0-9]+') THEN TRY_CAST(assignee AS INTEGER) END AS assignee, CASE WHEN regexp_full_match(nclass, '[+-]?[0-9]+') THEN TRY_CAST(nclass AS INTEGER) END AS nclass, count(DISTINCT patent) AS n_patents
FROM patents WHERE CASE WHEN regexp_full_match(assignee, '[+-]?[0-9]+') THEN TRY_CAST(assignee AS INTEGER) END IS NOT NULL AND CASE WHEN regexp_full_match(nclass, '[+-]?[0-9]+') THEN TRY_CAST(nclass AS INTEGER) END IS NOT NULL GROUP BY 1, 2
