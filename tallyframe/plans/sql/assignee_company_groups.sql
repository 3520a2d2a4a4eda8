WITH RECURSIVE names AS (
  SELECT CAST(assignee AS INTEGER) AS assignee, company,
         regexp_replace(lower(company), '[\s\p{P}\p{Z}\x0B\x85]+', '', 'g') AS name_key
  FROM (SELECT assignee, company FROM assignees UNION ALL SELECT assignee, company FROM assignee_updates)
  WHERE regexp_full_match(assignee, '[+-]?[0-9]+') AND TRY_CAST(assignee AS INTEGER) IS NOT NULL),
keys AS (SELECT DISTINCT assignee, name_key FROM names WHERE name_key <> ''),
reached AS (
  SELECT DISTINCT assignee, assignee AS other FROM names
  UNION
  SELECT r.assignee, b.assignee FROM reached r JOIN keys a ON r.other = a.assignee JOIN keys b ON a.name_key = b.name_key),
companies AS (SELECT assignee, min(other) AS company_id, count(*) AS n_codes FROM reached GROUP BY 1)
SELECT a.assignee, a.company_id, a.n_codes FROM companies a
