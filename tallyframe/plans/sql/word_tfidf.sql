WITH tok AS (SELECT file_name, line_no, unnest(regexp_extract_all(line, '[^ \t\n\r\f]+')) AS token FROM text_lines),
lw AS (SELECT file_name, lower(regexp_replace(token, '[^A-Za-z0-9]', '', 'g')) AS word FROM tok WHERE regexp_replace(token, '[^A-Za-z0-9]', '', 'g') <> ''),
c AS (SELECT file_name, word, count(*) AS n FROM lw GROUP BY 1, 2),
f AS (SELECT file_name, sum(n) AS w FROM c GROUP BY 1),
d AS (SELECT word, count(*) AS df FROM c GROUP BY 1),
nd AS (SELECT count(DISTINCT file_name) AS nd FROM text_lines)
SELECT c.file_name, c.word, c.n / f.w AS tf, ln(nd.nd / d.df) AS idf, (c.n / f.w) * ln(nd.nd / d.df) AS tfidf
FROM c JOIN f USING (file_name) JOIN d USING (word), nd
