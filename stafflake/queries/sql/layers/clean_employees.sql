-- Silver employees after the snapshot day's run.
-- uses: employees
SELECT * FROM employees
