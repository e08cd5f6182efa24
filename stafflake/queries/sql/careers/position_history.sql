-- The intervals in which each id held one role in one department.
-- uses: past_events
WITH named AS (
    SELECT
        id,
        day,
        coalesce(min(novo_cargo), min(cargo)) AS role,
        coalesce(min(nova_area), min(area)) AS department
    FROM past_events
    GROUP BY id, day
),
carried AS (
    SELECT
        id,
        day,
        arg_max(role, day) OVER so_far AS cargo,
        arg_max(department, day) OVER so_far AS area
    FROM named
    WINDOW so_far AS (PARTITION BY id ORDER BY day)
)
SELECT id, day AS valid_from, lead(day) OVER (PARTITION BY id ORDER BY day) AS valid_to, cargo, area
FROM (
    SELECT *
    FROM carried
    WINDOW in_order AS (PARTITION BY id ORDER BY day)
    QUALIFY cargo IS DISTINCT FROM lag(cargo) OVER in_order
        OR area IS DISTINCT FROM lag(area) OVER in_order
)
