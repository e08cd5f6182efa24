-- The decoded events of the good responses, each with its origin.
-- uses: feed_objects
SELECT
    response_id,
    CAST(item_no AS INT) AS item_no,
    TRY_CAST(item ->> 'colaborador_id' AS BIGINT) AS colaborador_id,
    item ->> 'tipo_movimentacao' AS tipo_movimentacao,
    item ->> 'data_movimentacao' AS data_movimentacao,
    coalesce(json_type(item, '$.detalhes') = 'OBJECT', false) AS has_detalhes,
    item ->> '$.detalhes.cargo' AS cargo,
    item ->> '$.detalhes.area' AS area,
    item ->> '$.detalhes.cargo_anterior' AS cargo_anterior,
    item ->> '$.detalhes.novo_cargo' AS novo_cargo,
    item ->> '$.detalhes.area_anterior' AS area_anterior,
    item ->> '$.detalhes.nova_area' AS nova_area,
    item ->> '$.detalhes.motivo' AS motivo,
    strftime(fetched_at, '%Y-%m-%d') AS dt_ingestao
FROM feed_objects
