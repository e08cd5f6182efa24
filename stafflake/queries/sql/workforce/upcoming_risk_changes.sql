-- The first of the next 90 days, tried one by one, on which an employee's level differs.
-- uses: active_in_role
SELECT
    id, area, cargo, risco_saida,
    arg_min(level, ahead) AS next_risk,
    DATE '2025-09-24' + CAST(min(ahead) AS INT) AS changes_on
FROM (
    SELECT
        *,
        CASE
            WHEN days_in_role + ahead > 1095 AND total_movimentacoes = 0 THEN 'Alto'
            WHEN days_in_role + ahead > 730 AND total_movimentacoes <= 1 THEN 'Médio'
            ELSE 'Baixo'
        END AS level
    FROM (SELECT *, unnest(generate_series(1, 90)) AS ahead FROM active_in_role)
)
WHERE level <> risco_saida
GROUP BY ALL
