-- The department of everyone at work on each reporting day.
-- uses: quarter_ends as reporting_days, employment_spells, position_history
SELECT at_work.day, at_work.id, coalesce(held.area, employees.area, 'Não Informada') AS area
FROM (
    SELECT day, id
    FROM reporting_days
    JOIN employment_spells ON start_date <= day AND day < coalesce(end_date, DATE 'infinity')
) AS at_work
ASOF LEFT JOIN position_history AS held ON held.id = at_work.id AND at_work.day >= held.valid_from
LEFT JOIN employees ON employees.id = at_work.id
