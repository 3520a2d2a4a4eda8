WITH tok AS (SELECT file_name, line_no, unnest(regexp_extract_all(line, '[^ \t\n\r\f]+')) AS token FROM text_lines)
SELECT regexp_replace(token, '[^A-Za-z0-9]', '', 'g') AS word, count(*) AS n FROM tok GROUP BY 1
