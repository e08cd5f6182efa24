-- Each employee's years since their last movement.
-- uses: profiles
SELECT id, data_ultima_movimentacao, days_in_role / 365 AS years_in_role FROM profiles
