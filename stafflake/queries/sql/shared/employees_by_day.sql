-- Each day's cleaned employees, one row per id.
-- uses: parsed_employees
SELECT *
FROM (
    SELECT
        id,
        trim(nome, ' ') AS nome,
        age AS idade,
        trim(coalesce(cargo, 'Não Informado'), ' ') AS cargo,
        hired AS data_de_admissao,
        trim(coalesce(area, 'Não Informada'), ' ') AS area,
        dt_ingestao
    FROM parsed_employees AS raw
    WHERE has_id AND raw.nome IS NOT NULL
)
QUALIFY 1 = row_number() OVER (
    PARTITION BY dt_ingestao, id
    ORDER BY nome, idade NULLS LAST, cargo, data_de_admissao NULLS LAST, area
)
