-- Headcount, mean age and logins per department and status.
-- uses: fact
SELECT
    area,
    status_colaborador,
    count(*) AS employees,
    avg(idade) AS mean_age,
    CAST(sum(logins_simulados) AS BIGINT) AS total_logins
FROM fact
GROUP BY ALL
