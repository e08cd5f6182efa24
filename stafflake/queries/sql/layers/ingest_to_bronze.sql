-- The rows of each bronze table and day once the next run has landed.
-- uses: ingest_employees, ingest_movements
SELECT table_name, dt_ingestao, count(*) AS row_count, count(*) FILTER (lacks_id) AS null_id_rows
FROM (
    SELECT 'colaboradores' AS table_name, dt_ingestao, id IS NULL AS lacks_id FROM ingest_employees
    UNION ALL
    SELECT 'movimentacoes', dt_ingestao, colaborador_id IS NULL FROM ingest_movements
    UNION ALL
    SELECT 'colaboradores', dt_ingestao, id IS NULL
    FROM bronze_colaboradores WHERE dt_ingestao <> '2025-09-24'
    UNION ALL
    SELECT 'movimentacoes', dt_ingestao, colaborador_id IS NULL
    FROM bronze_movimentacoes WHERE dt_ingestao <> '2025-09-24'
)
GROUP BY ALL
