-- Each id's distinct dated events of the four known types, numbered in order.
-- uses: trimmed_events
SELECT id, day, kind, row_number() OVER (PARTITION BY id ORDER BY day, place) AS step
FROM (
    SELECT DISTINCT
        id, day, kind,
        list_position(['Admissão', 'Promoção', 'Transferência', 'Desligamento'], kind) AS place
    FROM trimmed_events
)
WHERE day IS NOT NULL AND place > 0
