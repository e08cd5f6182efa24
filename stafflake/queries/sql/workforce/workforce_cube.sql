-- Totals for every subset of department, age band and risk level.
-- uses: fact
SELECT
    area,
    CASE
        WHEN idade >= 50 THEN '50+'
        WHEN idade >= 40 THEN '40-49'
        WHEN idade >= 30 THEN '30-39'
        WHEN idade < 30 THEN 'under 30'
        ELSE 'unknown'
    END AS age_band,
    risco_saida,
    count(*) AS employees,
    count(*) FILTER (status_colaborador = 'Ativo') AS active_employees,
    CAST(sum(total_movimentacoes) AS BIGINT) AS movements,
    count(DISTINCT cargo) AS role_count
FROM fact
GROUP BY CUBE (area, age_band, risco_saida)
HAVING count(*) > 0
