-- Each hire date of an id with a termination date at most 90 days later.
-- uses: all_events
WITH turns AS (
    SELECT DISTINCT id, tipo_movimentacao AS kind, data_movimentacao AS day FROM all_events
)
SELECT
    id,
    hires.day AS hire_date,
    exits.day AS exit_date,
    CAST(exits.day - hires.day AS INT) AS days_employed
FROM turns AS hires JOIN turns AS exits USING (id)
WHERE hires.kind = 'Admissão' AND exits.kind = 'Desligamento' AND days_employed BETWEEN 0 AND 90
