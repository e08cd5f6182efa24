-- The rows of each slice of the lake, with and without the people who left before 2020-09-24.
-- uses: employment_spells, refreshed_employees, refreshed_events
WITH expired AS (
    SELECT id FROM employment_spells GROUP BY id
    HAVING max(coalesce(end_date, DATE 'infinity')) < DATE '2020-09-24'
    EXCEPT
    SELECT id FROM events WHERE data_movimentacao >= DATE '2020-09-24'
),
stored AS (
    SELECT 'bronze_colaboradores' AS table_name, dt_ingestao AS slice, id FROM bronze_colaboradores
    UNION ALL
    SELECT 'bronze_movimentacoes', dt_ingestao, colaborador_id FROM bronze_movimentacoes
    UNION ALL
    SELECT unnest(['silver_colaboradores', 'fato_colaborador']), 'all', id FROM refreshed_employees
    UNION ALL
    SELECT 'silver_movimentacoes', coalesce(CAST(data_movimentacao AS VARCHAR), 'undated'), id
    FROM refreshed_events
)
SELECT table_name, slice, count(*) AS rows_before, count(*) - count(expired.id) AS rows_after
FROM stored LEFT JOIN expired ON expired.id = stored.id
GROUP BY ALL
