WITH l AS (SELECT file_name, len(regexp_extract_all(line, '[^ \t\n\r\f]+')) AS k FROM text_lines)
SELECT file_name, count(*) AS n_lines, count(CASE WHEN k = 0 THEN 1 END) AS n_blank, CAST(sum(k) AS BIGINT) AS n_tokens, CAST(max(k) AS BIGINT) AS max_tokens
FROM l GROUP BY 1
