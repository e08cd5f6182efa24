-- The three commonest reasons for leaving per year and department.
-- uses: exit_records
SELECT
    exit_year,
    area,
    CAST(row_number() OVER (same_group ORDER BY exits DESC, reason) AS INT) AS place,
    reason AS motivo,
    exits,
    exits / sum(exits) OVER same_group AS share
FROM (
    SELECT
        year(exit_date)::INT AS exit_year,
        area,
        coalesce(motivo, 'Não Informado') AS reason,
        count(*) AS exits
    FROM exit_records
    GROUP BY ALL
)
WINDOW same_group AS (PARTITION BY exit_year, area)
QUALIFY place <= 3
