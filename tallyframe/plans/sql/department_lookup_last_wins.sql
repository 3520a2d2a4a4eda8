WITH dl AS (SELECT dept_id, list(dept_name ORDER BY line_no DESC)[1] AS dept_name, CAST(max(line_no) AS INTEGER) AS line_no, count(*) AS n_lines FROM departments GROUP BY dept_id)
SELECT * FROM dl
