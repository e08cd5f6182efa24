-- The events first seen after the initial load, by arrival day and lateness.
-- uses: events_by_day
SELECT
    arrival AS dt_ingestao,
    CASE
        WHEN delay IS NULL THEN 'undated'
        WHEN delay < 0 THEN 'ahead'
        WHEN delay BETWEEN 0 AND 31 THEN 'month'
        WHEN delay BETWEEN 32 AND 365 THEN 'year'
        ELSE 'older'
    END AS lateness,
    count(*) AS event_count,
    count(DISTINCT id) AS id_count,
    CAST(max(delay) AS INT) AS max_delay_days
FROM (
    SELECT id, arrival, CAST(arrival AS DATE) - data_movimentacao AS delay
    FROM (
        SELECT * EXCLUDE (dt_ingestao), min(dt_ingestao) AS arrival FROM events_by_day GROUP BY ALL
    )
)
WHERE arrival > (SELECT min(dt_ingestao) FROM bronze_movimentacoes)
GROUP BY ALL
