-- The events that cannot follow the nearest earlier hire or termination.
-- uses: career_steps
SELECT
    entry.id,
    entry.day AS data_movimentacao,
    entry.kind AS tipo_movimentacao,
    CASE
        WHEN entry.kind = 'Admissão' AND state.kind = 'Admissão' THEN 'hired_twice'
        WHEN entry.kind <> 'Admissão' AND state.kind IS NULL THEN 'never_hired'
        WHEN entry.kind <> 'Admissão' AND state.kind = 'Desligamento' THEN 'after_termination'
    END AS fault,
    state.day AS state_since
FROM career_steps AS entry
ASOF LEFT JOIN (SELECT * FROM career_steps WHERE kind IN ('Admissão', 'Desligamento')) AS state
    ON entry.id = state.id AND entry.step > state.step
WHERE fault IS NOT NULL
