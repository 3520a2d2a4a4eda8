WITH cl AS (
  SELECT k AS nclass, list(title ORDER BY line_no DESC)[1] AS title, CAST(max(line_no) AS INTEGER) AS line_no, count(*) AS n_lines
  FROM (SELECT CASE WHEN regexp_full_match(nclass, '[+-]?[0-9]+') THEN TRY_CAST(nclass AS INTEGER) END AS k, title, line_no FROM patent_classes) WHERE k IS NOT NULL GROUP BY k)
SELECT nclass, title, line_no, n_lines FROM cl
