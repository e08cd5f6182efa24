-- Events by type, and distinct ids, per month.
-- uses: trimmed_events
SELECT
    CAST(date_trunc('month', day) AS DATE) AS month_start,
    count(*) FILTER (kind = 'Admissão') AS hires,
    count(*) FILTER (kind = 'Promoção') AS promotions,
    count(*) FILTER (kind = 'Transferência') AS transfers,
    count(*) FILTER (kind = 'Desligamento') AS terminations,
    count(*) - hires - promotions - transfers - terminations AS other_events,
    count(DISTINCT id) AS id_count
FROM trimmed_events
GROUP BY month_start
