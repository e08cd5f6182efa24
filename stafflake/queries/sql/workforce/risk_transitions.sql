-- Moves between risk levels from each ingestion day to the next.
-- uses: backfill_fact, export_days
SELECT *, employees / sum(employees) OVER (PARTITION BY to_day, from_risk) AS share
FROM (
    SELECT from_day, to_day, from_risk, to_risk, count(*) AS employees
    FROM (
        SELECT
            day_before AS from_day,
            days.dt_ingestao AS to_day,
            coalesce(max(risco_saida) FILTER (facts.dt_ingestao = day_before), 'absent')
                AS from_risk,
            coalesce(max(risco_saida) FILTER (facts.dt_ingestao > day_before), 'absent') AS to_risk
        FROM export_days AS days
        JOIN backfill_fact AS facts ON facts.dt_ingestao BETWEEN day_before AND days.dt_ingestao
        GROUP BY from_day, to_day, id
    )
    GROUP BY ALL
)
