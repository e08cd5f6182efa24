-- Active employees per risk level under each of 18 scenarios.
-- uses: profiles
WITH scenarios AS (
    SELECT *, unnest([true, false]) AS hires_count
    FROM (SELECT *, unnest([1, 2, 3]) AS medium_years FROM (SELECT unnest([3, 4, 5]) AS high_years))
),
active AS (
    SELECT
        days_in_role,
        unnest([true, false]) AS hires_count,
        total_movimentacoes - unnest([0, hires]) AS movements
    FROM (
        SELECT
            *,
            (SELECT count(*) FROM events WHERE id = profiles.id AND tipo_movimentacao = 'Admissão')
                AS hires
        FROM profiles
        WHERE status_colaborador = 'Ativo'
    )
)
SELECT
    high_years, medium_years, hires_count,
    count(*) FILTER (level = 'high') AS high_risk,
    count(*) FILTER (level = 'medium') AS medium_risk,
    count(*) FILTER (level = 'low') AS low_risk
FROM (
    SELECT
        *,
        CASE
            WHEN days_in_role > 365 * high_years AND movements = 0 THEN 'high'
            WHEN days_in_role > 365 * medium_years AND movements <= 1 THEN 'medium'
            WHEN movements IS NOT NULL THEN 'low'
        END AS level
    FROM scenarios LEFT JOIN active USING (hires_count)
)
GROUP BY ALL
