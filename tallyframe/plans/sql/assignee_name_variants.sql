WITH names AS (
  SELECT CAST(assignee AS INTEGER) AS assignee, company,
         regexp_replace(lower(company), '[\s\p{P}\p{Z}\x0B\x85]+', '', 'g') AS name_key
  FROM (SELECT assignee, company FROM assignees UNION ALL SELECT assignee, company FROM assignee_updates)
  WHERE regexp_full_match(assignee, '[+-]?[0-9]+') AND TRY_CAST(assignee AS INTEGER) IS NOT NULL),
spelled AS (
  SELECT assignee, name_key, list_sort(list(DISTINCT company)) AS names, count(*) AS n_lines
  FROM names WHERE company IS NOT NULL GROUP BY 1, 2)
SELECT assignee, name_key, names, n_lines, n_other FROM (
  SELECT *, CAST(sum(len(names)) OVER (PARTITION BY assignee) - len(names) AS BIGINT) AS n_other FROM spelled)
WHERE len(names) > 1
