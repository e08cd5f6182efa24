-- The exits from each active employee's department since their last movement.
-- uses: active_in_role, exit_records
SELECT
    id,
    area,
    (SELECT count(*) FROM exit_records WHERE area = staff.area AND exit_date > since)
        AS colleague_exits,
    (
        SELECT count(*)
        FROM exit_records
        WHERE area = staff.area AND cargo = staff.cargo AND exit_date > since
    ) AS same_role_exits,
    (SELECT min(exit_date) FROM exit_records WHERE area = staff.area AND exit_date > since)
        AS first_exit
FROM (SELECT id, area, cargo, data_ultima_movimentacao AS since FROM active_in_role) AS staff
