WITH tok AS (SELECT file_name, unnest(regexp_extract_all(line, '[^ \t\n\r\f]+')) AS token FROM text_lines),
lw AS (SELECT file_name, lower(regexp_replace(token, '[^A-Za-z0-9]', '', 'g')) AS word FROM tok),
c AS (SELECT file_name, word, count(*) AS n FROM lw WHERE word <> '' GROUP BY 1, 2),
p AS (SELECT file_name, word, n / sum(n) OVER (PARTITION BY file_name) * ln((SELECT count(DISTINCT file_name) FROM text_lines) / count(*) OVER (PARTITION BY word)) AS w FROM c),
s AS (SELECT a.file_name, b.file_name AS other_file, sum(a.w * b.w) AS dot FROM p a JOIN p b USING (word) GROUP BY 1, 2),
m AS (SELECT s.file_name, s.other_file, round(s.dot / sqrt(a.dot * b.dot), 6) AS similarity
      FROM s JOIN s a ON a.file_name = s.file_name AND a.other_file = s.file_name JOIN s b ON b.file_name = s.other_file AND b.other_file = s.other_file
      WHERE s.file_name <> s.other_file AND s.dot > 0),
r AS (SELECT file_name, row_number() OVER (PARTITION BY file_name ORDER BY similarity DESC, other_file)::INT AS rank, other_file, similarity FROM m WHERE similarity > 0)
SELECT * FROM r WHERE rank <= 5
