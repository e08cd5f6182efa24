-- The CSV files of a series of runs.
SELECT * FROM daily_employee_files
