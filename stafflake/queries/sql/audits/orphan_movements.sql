-- The events of ids that are no employee.
-- uses: employees, events
SELECT
    id,
    count(*) AS event_count,
    min(data_movimentacao) AS first_date,
    max(data_movimentacao) AS last_date,
    count(*) FILTER (tipo_movimentacao = 'Desligamento') > 0 AS terminated,
    (SELECT max(dt_ingestao) FROM bronze_colaboradores WHERE id = events.id) AS last_listed
FROM events
WHERE id NOT IN (SELECT id FROM employees)
GROUP BY id
