-- Each employee's risk level beside the inputs of the rule.
-- uses: profiles
SELECT id, status_colaborador, days_in_role / 365 AS years_in_role, total_movimentacoes, risco_saida
FROM profiles
