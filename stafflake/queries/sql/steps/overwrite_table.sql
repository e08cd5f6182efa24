-- What the table holds after the second write: only the snapshot day's employees.
-- uses: employees
SELECT * FROM employees
