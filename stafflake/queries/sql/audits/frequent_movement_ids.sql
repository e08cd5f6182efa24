-- The ids that hold at least 0.2% of a day's feed rows with an id.
SELECT
    dt_ingestao,
    colaborador_id,
    count(*) AS approx_rows,
    CAST(sum(count(*)) OVER (PARTITION BY dt_ingestao) AS BIGINT) AS day_rows
FROM bronze_movimentacoes
WHERE colaborador_id IS NOT NULL
GROUP BY dt_ingestao, colaborador_id
QUALIFY approx_rows * 500 >= day_rows
