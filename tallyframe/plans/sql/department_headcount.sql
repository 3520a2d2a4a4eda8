WITH dl AS (SELECT dept_id, list(dept_name ORDER BY line_no DESC)[1] AS dept_name, CAST(max(line_no) AS INTEGER) AS line_no, count(*) AS n_lines FROM departments GROUP BY dept_id),
c AS (SELECT dept_id, count(*) AS n_rows, count(DISTINCT employee) AS n_employees FROM employees GROUP BY 1)
SELECT dl.dept_id, dl.dept_name, coalesce(c.n_rows, 0) AS n_rows, coalesce(c.n_employees, 0) AS n_employees
FROM dl LEFT JOIN c USING (dept_id)
