SELECT employee, dept_id, count(*) AS n FROM employees
WHERE dept_id IS NULL OR dept_id NOT IN (SELECT dept_id FROM departments) GROUP BY 1, 2
