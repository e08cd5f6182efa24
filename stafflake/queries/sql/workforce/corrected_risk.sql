-- Status and risk from past promotions, transfers and rehires, beside the published ones.
-- uses: profiles, past_events
WITH steps AS (
    SELECT id, kind, day FROM past_events
    UNION ALL
    SELECT id, 'Admissão', data_de_admissao FROM profiles WHERE data_de_admissao <= as_of
),
careers AS (
    SELECT
        id,
        last(kind ORDER BY day, kind) FILTER (kind IN ('Admissão', 'Desligamento')) AS last_turn,
        max(day) FILTER (kind IN ('Admissão', 'Promoção', 'Transferência')) AS in_role_since,
        count(*) FILTER (kind IN ('Promoção', 'Transferência')) AS moves
    FROM steps
    GROUP BY id
)
SELECT
    id,
    status_colaborador,
    risco_saida,
    CASE last_turn WHEN 'Desligamento' THEN 'Desligado' ELSE 'Ativo' END AS corrected_status,
    in_role_since,
    coalesce(moves, 0) AS career_moves,
    CASE
        WHEN corrected_status = 'Desligado' THEN 'N/A (Desligado)'
        WHEN as_of - in_role_since > 1095 AND career_moves = 0 THEN 'Alto'
        WHEN as_of - in_role_since > 730 AND career_moves <= 1 THEN 'Médio'
        ELSE 'Baixo'
    END AS corrected_risk
FROM profiles LEFT JOIN careers USING (id)
