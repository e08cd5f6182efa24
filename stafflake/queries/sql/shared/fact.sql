-- The ten published columns of the employee fact.
-- uses: profiles
SELECT
    id, nome, idade, cargo, area, data_ultima_movimentacao, total_movimentacoes,
    logins_simulados, status_colaborador, risco_saida
FROM profiles
