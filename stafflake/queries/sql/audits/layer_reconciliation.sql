-- Each bronze day's rows as incomplete, duplicate or kept.
-- uses: employees_by_day, events_by_day
SELECT
    table_name,
    dt_ingestao,
    count(incomplete) AS bronze_rows,
    count(*) FILTER (incomplete) AS incomplete_rows,
    count(*) FILTER (NOT incomplete) - count(undated) AS duplicate_rows,
    count(undated) AS silver_rows,
    count(*) FILTER (undated) AS undated_rows
FROM (
    SELECT 'colaboradores', dt_ingestao, id IS NULL OR nome IS NULL, NULL FROM bronze_colaboradores
    UNION ALL
    SELECT 'colaboradores', dt_ingestao, NULL, data_de_admissao IS NULL FROM employees_by_day
    UNION ALL
    SELECT 'movimentacoes', dt_ingestao, colaborador_id IS NULL OR data_movimentacao IS NULL, NULL
    FROM bronze_movimentacoes
    UNION ALL
    SELECT 'movimentacoes', dt_ingestao, NULL, data_movimentacao IS NULL FROM events_by_day
) AS both_layers (table_name, dt_ingestao, incomplete, undated)
GROUP BY ALL
