-- Each employee beside a summary of their events, and the date that risk is measured at.
-- uses: employees, events
SELECT
    employees.*,
    DATE '2025-09-24' AS as_of,
    max(data_movimentacao) AS last_event,
    nullif(count(events.id), 0) AS event_count,
    bool_or(coalesce(tipo_movimentacao = 'Desligamento', false))
        FILTER (events.id IS NOT NULL) AS terminated
FROM employees LEFT JOIN events ON events.id = employees.id
GROUP BY ALL
