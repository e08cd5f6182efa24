-- The raw events with at least one fault.
-- uses: parsed_events
SELECT
    * EXCLUDE (event_date),
    concat_ws(
        ',',
        CASE WHEN colaborador_id IS NULL THEN 'missing_id' END,
        CASE WHEN data_movimentacao IS NULL THEN 'missing_date' END,
        CASE WHEN data_movimentacao IS NOT NULL AND event_date IS NULL THEN 'bad_date' END,
        CASE WHEN event_date > CAST(dt_ingestao AS DATE) THEN 'future_date' END,
        CASE WHEN coalesce(tipo_movimentacao, '')
            NOT IN ('Admissão', 'Promoção', 'Transferência', 'Desligamento') THEN 'unknown_type'
        END
    ) AS faults,
    colaborador_id IS NULL OR data_movimentacao IS NULL AS incomplete
FROM parsed_events
WHERE faults <> ''
