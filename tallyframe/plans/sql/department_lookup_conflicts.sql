SELECT dept_id, CAST(count(DISTINCT dept_name) AS BIGINT) AS n_names, count(*) AS n_lines,
       list(DISTINCT dept_name ORDER BY dept_name) AS names, list(dept_name ORDER BY line_no DESC)[1] AS winning_name
FROM departments GROUP BY dept_id HAVING count(DISTINCT dept_name) > 1
