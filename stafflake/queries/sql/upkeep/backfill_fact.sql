-- The fact of every ingestion day, as of that day.
-- uses: daily_fact_inputs as fact_inputs, profiles
SELECT
    dt_ingestao, id, nome, idade, cargo, area, data_ultima_movimentacao, total_movimentacoes,
    logins_simulados, status_colaborador, risco_saida
FROM profiles
