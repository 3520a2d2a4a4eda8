WITH tok AS (SELECT file_name, line_no, unnest(regexp_extract_all(line, '[^ \t\n\r\f]+')) AS token FROM text_lines),
w AS (SELECT upper(regexp_replace(token, '[^A-Za-z0-9]', '', 'g')) AS word, count(*) AS n FROM tok GROUP BY 1)
SELECT CAST(CASE WHEN length(word) <= 5 THEN 0 WHEN length(word) <= 7 THEN 1 WHEN length(word) <= 10 THEN 2 ELSE 3 END AS INTEGER) AS route,
       word, CAST(length(word) AS INTEGER) AS word_length, n
FROM w
