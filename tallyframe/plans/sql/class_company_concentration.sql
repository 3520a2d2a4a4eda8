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
companies AS (SELECT assignee, min(other) AS company_id, count(*) AS n_codes FROM reached GROUP BY 1),
usable AS (
  SELECT DISTINCT patent, CAST(nclass AS INTEGER) AS nclass, CAST(assignee AS INTEGER) AS assignee,
         CAST(year(grant_date) // 10 * 10 AS INTEGER) AS decade
  FROM patents
  WHERE regexp_full_match(nclass, '[+-]?[0-9]+') AND TRY_CAST(nclass AS INTEGER) IS NOT NULL
    AND regexp_full_match(assignee, '[+-]?[0-9]+') AND TRY_CAST(assignee AS INTEGER) IS NOT NULL),
counts AS (
  SELECT nclass, decade, coalesce(company_id, assignee) AS company_id, count(*) AS n
  FROM usable LEFT JOIN companies USING (assignee) GROUP BY ALL)
SELECT nclass, decade, CAST(sum(n) AS BIGINT) AS n_patents, count(*) AS n_companies,
       CAST(sum(n * n) AS DOUBLE) / (sum(n) * sum(n)) AS concentration,
       list(company_id ORDER BY n DESC, company_id)[1] AS top_company, max(n) / sum(n) AS top_share
FROM counts GROUP BY 1, 2
