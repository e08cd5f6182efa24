-- The cleaned events of the snapshot day.
-- uses: events_by_day
SELECT * EXCLUDE (dt_ingestao) FROM events_by_day WHERE dt_ingestao = '2025-09-23'
