-- Each raw event date beside its date.
-- uses: parsed_events
SELECT dt_ingestao, colaborador_id, data_movimentacao, event_date FROM parsed_events
