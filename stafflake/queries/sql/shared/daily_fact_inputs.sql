-- Each day's employees beside a summary of their events of that day.
-- uses: employees_by_day, events_by_day
SELECT
    staff.*,
    CAST(staff.dt_ingestao AS DATE) AS as_of,
    max(data_movimentacao) AS last_event,
    count(sent.id) AS event_count,
    bool_or(tipo_movimentacao = 'Desligamento') AS terminated
FROM employees_by_day AS staff
LEFT JOIN events_by_day AS sent ON sent.id = staff.id AND sent.dt_ingestao = staff.dt_ingestao
GROUP BY ALL
