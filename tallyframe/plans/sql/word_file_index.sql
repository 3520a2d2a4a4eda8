WITH tok AS (SELECT file_name, line_no, unnest(regexp_extract_all(line, '[^ \t\n\r\f]+')) AS token FROM text_lines),
lw AS (SELECT file_name, lower(regexp_replace(token, '[^A-Za-z0-9]', '', 'g')) AS word FROM tok WHERE regexp_replace(token, '[^A-Za-z0-9]', '', 'g') <> ''),
c AS (SELECT file_name, word, count(*) AS n FROM lw GROUP BY 1, 2)
SELECT word, count(*) AS n_files, CAST(sum(n) AS BIGINT) AS n, list(file_name ORDER BY file_name) AS files FROM c GROUP BY 1
