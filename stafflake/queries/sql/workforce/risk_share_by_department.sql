-- Each risk level's share of a department's active staff, and its lift over the company's share.
-- uses: fact
SELECT
    *,
    employees / sum(employees) OVER (PARTITION BY area) AS share,
    share / (sum(employees) OVER (PARTITION BY risco_saida) / sum(employees) OVER ()) AS lift
FROM (
    SELECT area, risco_saida, count(*) AS employees
    FROM fact
    WHERE status_colaborador = 'Ativo'
    GROUP BY ALL
)
