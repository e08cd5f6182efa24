-- Each id and termination date, with the reason and the position held on that day.
-- uses: position_history
SELECT
    exits.id,
    exits.day AS exit_date,
    motivo,
    coalesce(held.cargo, 'Não Informado') AS cargo,
    coalesce(held.area, 'Não Informada') AS area,
    CAST(exits.day - hires.day AS INT) AS days_since_hire
FROM (
    SELECT id, day, min(motivo) AS motivo FROM past_events WHERE kind = 'Desligamento' GROUP BY ALL
) AS exits
ASOF LEFT JOIN position_history AS held ON held.id = exits.id AND exits.day >= held.valid_from
ASOF LEFT JOIN (SELECT DISTINCT id, day FROM past_events WHERE kind = 'Admissão') AS hires
    ON hires.id = exits.id AND exits.day >= hires.day
