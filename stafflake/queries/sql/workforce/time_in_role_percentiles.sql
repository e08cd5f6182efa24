-- Exact percentiles of active employees' years in role per department.
-- uses: active_in_role
SELECT
    area,
    count(*) AS employees,
    quantile_cont(days_in_role / 365, 0.25) AS p25,
    quantile_cont(days_in_role / 365, 0.5) AS p50,
    quantile_cont(days_in_role / 365, 0.75) AS p75,
    quantile_cont(days_in_role / 365, 0.9) AS p90
FROM active_in_role
GROUP BY area
