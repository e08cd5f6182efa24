-- The pairs of department and role without a terminated employee.
-- uses: fact
SELECT area, cargo, count(*) AS employees
FROM fact
ANTI JOIN (SELECT area, cargo FROM fact WHERE status_colaborador = 'Desligado') USING (area, cargo)
GROUP BY ALL
