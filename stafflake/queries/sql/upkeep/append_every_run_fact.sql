-- Movement count and risk with every day's copy of an event counting, and with one.
-- uses: all_events as events, profiles
SELECT
    id,
    stored AS total_movimentacoes,
    CASE WHEN stored > 1 AND NOT terminated THEN 'Baixo' ELSE once.risco_saida END AS risco_saida,
    once.total_movimentacoes AS distinct_movements,
    once.risco_saida AS distinct_risk
FROM (
    SELECT *, (SELECT count(*) FROM events_by_day WHERE id = profiles.id) AS stored FROM profiles
) AS once
