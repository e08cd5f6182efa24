-- Each active employee's standing by days in role within department and role.
-- uses: active_in_role
SELECT
    id, area, cargo, days_in_role,
    count(*) OVER (PARTITION BY area, cargo) AS peers,
    rank() OVER (PARTITION BY area, cargo ORDER BY days_in_role DESC) AS peer_rank,
    (rank() OVER (PARTITION BY area, cargo ORDER BY days_in_role) - 1) / peers AS longer_than_share
FROM active_in_role
