-- The Kaplan-Meier survival curve of each hiring department.
-- uses: employment_spells, position_history
WITH observations AS (
    SELECT coalesce(held.area, 'Não Informada') AS area, spell_days, end_date
    FROM employment_spells AS spells
    ASOF LEFT JOIN position_history AS held ON held.id = spells.id AND start_date >= valid_from
)
SELECT *, product(1 - exits / at_risk) OVER (PARTITION BY area ORDER BY spell_days) AS survival
FROM (
    SELECT
        area,
        spell_days,
        (
            SELECT count(*)
            FROM observations
            WHERE area = ended.area AND spell_days >= ended.spell_days
        ) AS at_risk,
        count(*) AS exits
    FROM observations AS ended
    WHERE end_date IS NOT NULL
    GROUP BY area, spell_days
)
