-- Each employee's last movement beside the two dates that it is chosen from.
-- uses: profiles
SELECT id, last_event, data_de_admissao, data_ultima_movimentacao FROM profiles
