-- The cleaned events that are terminations.
-- uses: events
SELECT * FROM events WHERE tipo_movimentacao = 'Desligamento'
