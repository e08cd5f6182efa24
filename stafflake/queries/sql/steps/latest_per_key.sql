-- The latest event date of each id.
-- uses: events
SELECT id, max(data_movimentacao) AS data_movimentacao FROM events GROUP BY id
