-- Each employee's cleaned row of the latest day that lists them.
-- uses: employees_by_day
SELECT * FROM employees_by_day QUALIFY dt_ingestao = max(dt_ingestao) OVER (PARTITION BY id)
