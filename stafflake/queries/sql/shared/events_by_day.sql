-- Each day's distinct cleaned events.
-- uses: parsed_events
SELECT DISTINCT
    colaborador_id AS id,
    * EXCLUDE (colaborador_id, event_date) REPLACE (event_date AS data_movimentacao)
FROM parsed_events AS raw
WHERE colaborador_id IS NOT NULL AND raw.data_movimentacao IS NOT NULL
