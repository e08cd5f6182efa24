-- The share promoted in the past year per department and age band, against the department's.
-- uses: profiles, past_events
WITH bands AS (
    SELECT
        area,
        CASE
            WHEN idade >= 50 THEN '50+'
            WHEN idade >= 40 THEN '40-49'
            WHEN idade >= 30 THEN '30-39'
            WHEN idade IS NOT NULL THEN 'under 30'
            ELSE 'unknown'
        END AS age_band,
        count(*) AS employees,
        count(risen.id) AS promoted
    FROM profiles
    LEFT JOIN (
        SELECT DISTINCT id FROM past_events WHERE kind = 'Promoção' AND day > DATE '2024-09-24'
    ) AS risen ON risen.id = profiles.id
    WHERE status_colaborador = 'Ativo' AND data_de_admissao <= DATE '2024-09-24'
    GROUP BY ALL
)
SELECT
    *,
    promoted / employees AS promotion_rate,
    promotion_rate * sum(employees) OVER department
        / nullif(sum(promoted) OVER department, 0) AS lift
FROM bands
WINDOW department AS (PARTITION BY area)
