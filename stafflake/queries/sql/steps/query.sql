-- The risk mix of each role's active employees.
-- uses: fact
SELECT
    cargo,
    risco_saida,
    count(*) AS employees,
    avg(idade) AS mean_age,
    min(data_ultima_movimentacao) AS oldest_movement
FROM fact
WHERE status_colaborador = 'Ativo'
GROUP BY ALL
