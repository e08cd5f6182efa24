-- The cleaned events with their details stripped of outer spaces, and blank ones as null.
-- uses: events
SELECT
    id,
    tipo_movimentacao AS kind,
    data_movimentacao AS day,
    nullif(trim(COLUMNS('cargo|area|motivo'), ' '), '')
FROM events
