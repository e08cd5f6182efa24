-- The roles with more than five employees at high or medium risk.
-- uses: fact
SELECT
    cargo,
    count(*) FILTER (risco_saida IN ('Alto', 'Médio')) AS at_risk,
    count(*) FILTER (risco_saida = 'Alto') AS high_risk,
    count(*) FILTER (status_colaborador = 'Ativo') AS active_employees,
    at_risk / active_employees AS at_risk_share,
    count(DISTINCT area) FILTER (risco_saida IN ('Alto', 'Médio')) AS departments
FROM fact
GROUP BY cargo
HAVING at_risk > 5
