-- Employees with missing hire dates, roles and departments taken from their events.
-- uses: employees_with_standing
SELECT
    id,
    coalesce(data_de_admissao, first_hire) AS data_de_admissao,
    CASE WHEN cargo_filled THEN last_role ELSE cargo END AS cargo,
    CASE WHEN area_filled THEN last_department ELSE area END AS area,
    date_filled, cargo_filled, area_filled
FROM (
    SELECT
        *,
        data_de_admissao IS NULL AND first_hire IS NOT NULL AS date_filled,
        cargo IN ('', 'Não Informado') AND coalesce(last_role <> cargo, false) AS cargo_filled,
        area IN ('', 'Não Informada') AND coalesce(last_department <> area, false) AS area_filled
    FROM employees_with_standing
)
