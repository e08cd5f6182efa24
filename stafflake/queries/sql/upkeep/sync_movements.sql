-- The events that only one of two neighbouring feed days has.
-- uses: events_by_day
WITH days AS (
    SELECT dt_ingestao AS today, lag(dt_ingestao) OVER (ORDER BY dt_ingestao) AS day_before
    FROM (SELECT DISTINCT dt_ingestao FROM bronze_movimentacoes)
    QUALIFY day_before IS NOT NULL
),
earlier AS (
    SELECT today, sent.* EXCLUDE (dt_ingestao)
    FROM days JOIN events_by_day AS sent ON dt_ingestao = day_before
),
later AS (
    SELECT today, sent.* EXCLUDE (dt_ingestao)
    FROM days JOIN events_by_day AS sent ON dt_ingestao = today
)
SELECT today AS dt_ingestao, 'added' AS change_type, * EXCLUDE (today)
FROM (FROM later EXCEPT FROM earlier)
UNION ALL
SELECT today, 'withdrawn', * EXCLUDE (today) FROM (FROM earlier EXCEPT FROM later)
