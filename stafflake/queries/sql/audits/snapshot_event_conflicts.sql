-- The fields for which export and events give different values.
-- uses: employees_with_standing
SELECT id, 'cargo' AS field_name, cargo AS snapshot_value, last_role AS event_value
FROM employees_with_standing
WHERE cargo NOT IN ('', 'Não Informado', last_role)
UNION ALL
SELECT id, 'area', area, last_department
FROM employees_with_standing
WHERE area NOT IN ('', 'Não Informada', last_department)
UNION ALL
SELECT id, 'data_de_admissao', CAST(data_de_admissao AS VARCHAR), CAST(first_hire AS VARCHAR)
FROM employees_with_standing
WHERE data_de_admissao <> first_hire
