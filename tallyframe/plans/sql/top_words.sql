WITH tok AS (SELECT file_name, line_no, unnest(regexp_extract_all(line, '[^ \t\n\r\f]+')) AS token FROM text_lines),
lw AS (SELECT file_name, lower(regexp_replace(token, '[^A-Za-z0-9]', '', 'g')) AS word FROM tok WHERE regexp_replace(token, '[^A-Za-z0-9]', '', 'g') <> ''),
c AS (SELECT word, count(*) AS n FROM lw GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY n DESC, word) AS INTEGER) AS rank, word, n FROM c ORDER BY n DESC, word LIMIT 100
