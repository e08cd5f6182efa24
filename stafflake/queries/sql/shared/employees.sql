-- The cleaned employees of the snapshot day.
-- uses: employees_by_day
SELECT * FROM employees_by_day WHERE dt_ingestao = '2025-09-23'
