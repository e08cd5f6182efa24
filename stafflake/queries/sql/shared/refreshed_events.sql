-- Each cleaned event, once, of the days that both bronze tables have.
-- uses: events_by_day
SELECT DISTINCT * EXCLUDE (dt_ingestao)
FROM events_by_day
WHERE dt_ingestao IN (SELECT dt_ingestao FROM bronze_colaboradores)
