-- The landed events with their details spread out.
SELECT
    colaborador_id, tipo_movimentacao, data_movimentacao,
    detalhes IS NOT NULL AS has_detalhes, detalhes.*, dt_ingestao
FROM bronze_movimentacoes
