-- The winning row of each day and id.
-- uses: employees_by_day
SELECT * FROM employees_by_day
