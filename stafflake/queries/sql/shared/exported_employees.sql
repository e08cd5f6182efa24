-- The cleaned employees of the CSV export.
-- uses: numbered_export as raw_employees, employees_by_day
SELECT * FROM employees_by_day
