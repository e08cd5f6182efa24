-- The CSV files of the next run.
SELECT * FROM employee_files
