-- Each cleaned event of any day, once.
-- uses: events_by_day
SELECT DISTINCT * EXCLUDE (dt_ingestao) FROM events_by_day
