-- Each source's rows on every ingestion day of either source, against its previous delivery.
WITH sizes AS (
    SELECT 'colaboradores' AS table_name, dt_ingestao, count(*) AS size
    FROM bronze_colaboradores GROUP BY ALL
    UNION ALL
    SELECT 'movimentacoes', dt_ingestao, count(*) FROM bronze_movimentacoes GROUP BY ALL
),
expected AS (
    SELECT DISTINCT unnest(['colaboradores', 'movimentacoes']) AS table_name, dt_ingestao FROM sizes
)
SELECT
    expected.*,
    coalesce(sizes.size, 0) AS row_count,
    earlier.size AS previous_rows,
    sizes.size / earlier.size - 1 AS growth,
    CASE
        WHEN row_count = 0 THEN 'missing'
        WHEN growth < -0.05 THEN 'shrank'
        WHEN growth > 0.05 THEN 'surged'
    END AS alert
FROM expected
LEFT JOIN sizes USING (table_name, dt_ingestao)
ASOF LEFT JOIN sizes AS earlier
    ON earlier.table_name = expected.table_name AND expected.dt_ingestao > earlier.dt_ingestao
