WITH tok AS (SELECT file_name, line_no, generate_subscripts(regexp_extract_all(line, '[^ \t\n\r\f]+'), 1) AS pos, unnest(regexp_extract_all(line, '[^ \t\n\r\f]+')) AS token FROM text_lines),
w AS (SELECT file_name, line_no, pos, lower(regexp_replace(token, '[^A-Za-z0-9]', '', 'g')) AS word FROM tok
      WHERE regexp_replace(token, '[^A-Za-z0-9]', '', 'g') <> ''),
o AS (SELECT word AS first, lead(word) OVER (PARTITION BY file_name, line_no ORDER BY pos) AS second FROM w)
SELECT first, second, count(*) AS n FROM o WHERE second IS NOT NULL GROUP BY 1, 2
