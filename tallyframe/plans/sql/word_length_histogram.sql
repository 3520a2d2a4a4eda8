WITH tok AS (SELECT file_name, line_no, unnest(regexp_extract_all(line, '[^ \t\n\r\f]+')) AS token FROM text_lines)
SELECT CAST(length(token) + length(regexp_replace(token, '[^\x{10000}-\x{10FFFF}]', '', 'g')) AS INTEGER) AS word_length, count(*) AS n
FROM tok GROUP BY 1
