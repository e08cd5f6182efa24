-- The terminated employees who were rehired or whose exit is still to come.
-- uses: fact
SELECT
    id,
    CASE
        WHEN last_hire > last_termination THEN 'rehired'
        WHEN last_termination IS NULL AND next_termination IS NOT NULL THEN 'serving_notice'
    END AS situation,
    last_hire, last_termination, next_termination
FROM (
    SELECT
        id,
        max(day) FILTER (kind = 'Admissão' AND day <= DATE '2025-09-24') AS last_hire,
        max(day) FILTER (kind = 'Desligamento' AND day <= DATE '2025-09-24') AS last_termination,
        min(day) FILTER (kind = 'Desligamento' AND day > DATE '2025-09-24') AS next_termination
    FROM events AS turns (id, kind, day)
    WHERE id IN (SELECT id FROM fact WHERE status_colaborador = 'Desligado')
    GROUP BY id
)
WHERE situation IS NOT NULL
