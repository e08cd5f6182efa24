-- The employees with more movements than their department's mean.
-- uses: fact
SELECT
    id, nome, area, total_movimentacoes,
    avg(total_movimentacoes) OVER (PARTITION BY area) AS department_mean
FROM fact
QUALIFY total_movimentacoes > department_mean
