-- The terminations of the first half of 2025.
-- uses: filter_event_type
SELECT *
FROM filter_event_type
WHERE data_movimentacao BETWEEN DATE '2025-01-01' AND DATE '2025-06-30'
