-- Periods of employment. The hires that share their next termination are one spell.
-- uses: employees, past_events
SELECT
    hires.id,
    CAST(row_number() OVER (PARTITION BY hires.id ORDER BY min(hires.day)) AS INT) AS spell_no,
    min(hires.day) AS start_date,
    ends.day AS end_date,
    CAST(coalesce(ends.day, DATE '2025-09-24') - min(hires.day) AS INT) AS spell_days
FROM (
    SELECT id, day FROM past_events WHERE kind = 'Admissão'
    UNION
    SELECT id, data_de_admissao FROM employees WHERE data_de_admissao <= DATE '2025-09-24'
) AS hires
ASOF LEFT JOIN (SELECT DISTINCT id, day FROM past_events WHERE kind = 'Desligamento') AS ends
    ON hires.id = ends.id AND hires.day <= ends.day
GROUP BY hires.id, ends.day
