-- Departments per table version: one version per day, then the first day and the last again.
-- uses: employees_by_day, export_days
SELECT
    CAST(number AS INT) AS table_version,
    area,
    count(*) AS employees,
    max(data_de_admissao) AS latest_hire
FROM employees_by_day
JOIN (
    SELECT day_no AS number, dt_ingestao FROM export_days
    UNION ALL SELECT count(*) + 1, min(dt_ingestao) FROM export_days
    UNION ALL SELECT count(*) + 2, max(dt_ingestao) FROM export_days
) USING (dt_ingestao)
GROUP BY ALL
