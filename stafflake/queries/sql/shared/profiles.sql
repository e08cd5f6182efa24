-- The fact's derived columns beside their inputs.
-- uses: fact_inputs
SELECT
    *,
    coalesce(last_event, data_de_admissao) AS data_ultima_movimentacao,
    coalesce(event_count, 0) AS total_movimentacoes,
    TRY_CAST(round(idade / 10) * 100 AS INT) AS logins_simulados,
    CASE WHEN terminated THEN 'Desligado' ELSE 'Ativo' END AS status_colaborador,
    CAST(as_of - data_ultima_movimentacao AS INT) AS days_in_role,
    CASE
        WHEN terminated THEN 'N/A (Desligado)'
        WHEN days_in_role > 1095 AND total_movimentacoes = 0 THEN 'Alto'
        WHEN days_in_role > 730 AND total_movimentacoes <= 1 THEN 'Médio'
        ELSE 'Baixo'
    END AS risco_saida
FROM fact_inputs
