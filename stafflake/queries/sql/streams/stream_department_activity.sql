-- All days' distinct dated events per week and department.
-- uses: employees, all_events
SELECT
    CAST(date_trunc('week', data_movimentacao) AS DATE) AS week_start,
    employees.area,
    count(*) AS event_count,
    count(*) FILTER (tipo_movimentacao = 'Admissão') AS hires,
    count(*) FILTER (tipo_movimentacao = 'Desligamento') AS terminations
FROM all_events LEFT JOIN employees USING (id)
WHERE data_movimentacao IS NOT NULL
GROUP BY ALL
