-- Each longest run of consecutive export days on which an employee has the same values.
-- uses: employees_by_day, export_days
SELECT
    id, nome, idade, cargo, data_de_admissao, area,
    CAST(row_number() OVER (PARTITION BY id ORDER BY min(day_no)) AS INT) AS version_no,
    min(dt_ingestao) AS valid_from,
    arg_max_null(day_after, day_no) AS valid_to
FROM (
    SELECT *, day_no - row_number() OVER (
        PARTITION BY id, nome, idade, cargo, data_de_admissao, area ORDER BY day_no
    ) AS run
    FROM employees_by_day JOIN export_days USING (dt_ingestao)
)
GROUP BY id, nome, idade, cargo, data_de_admissao, area, run
