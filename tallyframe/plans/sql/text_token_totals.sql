WITH tok AS (SELECT file_name, line_no, unnest(regexp_extract_all(line, '[^ \t\n\r\f]+')) AS token FROM text_lines),
w AS (SELECT regexp_replace(token, '[^A-Za-z0-9]', '', 'g') AS word FROM tok)
SELECT (SELECT count(DISTINCT file_name) FROM text_lines) AS n_files,
       (SELECT count(*) FROM text_lines) AS n_lines,
       (SELECT count(*) FROM w) AS n_tokens,
       (SELECT count(*) FROM w WHERE word = '') AS n_empty_words,
       (SELECT count(DISTINCT word) FROM w) AS n_distinct_words,
       (SELECT count(DISTINCT upper(word)) FROM w) AS n_distinct_upper
