-- Each id's latest event date, the least type on it and the number of events that tie.
-- uses: events
SELECT id, data_movimentacao, min(tipo_movimentacao) AS tipo_movimentacao, count(*) AS tied_events
FROM (
    SELECT * FROM events
    QUALIFY data_movimentacao IS NOT DISTINCT FROM max(data_movimentacao) OVER (PARTITION BY id)
)
GROUP BY id, data_movimentacao
