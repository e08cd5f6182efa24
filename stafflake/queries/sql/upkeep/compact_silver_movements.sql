-- Rows per event date with every day's feed stored, and with each event stored once.
-- uses: events_by_day
SELECT data_movimentacao, CAST(sum(copies) AS BIGINT) AS rows_before, count(*) AS rows_after
FROM (SELECT * EXCLUDE (dt_ingestao), count(*) AS copies FROM events_by_day GROUP BY ALL)
GROUP BY ALL
