-- Transfers per ordered pair of departments.
-- uses: trimmed_events
WITH pairs AS (
    SELECT area_anterior, nova_area, count(*) AS transfers, count(DISTINCT id) AS id_count
    FROM trimmed_events
    WHERE kind = 'Transferência' AND area_anterior <> nova_area
    GROUP BY ALL
)
SELECT
    pairs.*,
    pairs.transfers / sum(pairs.transfers) OVER (PARTITION BY pairs.area_anterior) AS share,
    pairs.transfers - coalesce(back.transfers, 0) AS net_transfers
FROM pairs
LEFT JOIN pairs AS back
    ON back.area_anterior = pairs.nova_area AND back.nova_area = pairs.area_anterior
