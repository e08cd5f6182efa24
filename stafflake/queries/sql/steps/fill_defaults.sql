-- The raw employee rows with stand-ins for a missing role or department.
SELECT * REPLACE (
    coalesce(cargo, 'Não Informado') AS cargo, coalesce(area, 'Não Informada') AS area
)
FROM bronze_colaboradores
