-- The distinct cleaned events of the feed.
-- uses: read_json_endpoint
SELECT DISTINCT
    colaborador_id AS id,
    tipo_movimentacao,
    CASE WHEN regexp_full_match(data_movimentacao, '\d{4}-\d\d-\d\d')
        AND data_movimentacao >= '0001' THEN TRY_CAST(data_movimentacao AS DATE)
    END AS data_movimentacao,
    * EXCLUDE (colaborador_id, tipo_movimentacao, data_movimentacao)
FROM read_json_endpoint AS raw
WHERE colaborador_id IS NOT NULL AND raw.data_movimentacao IS NOT NULL
