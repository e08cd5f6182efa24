-- Null, blank, padded and distinct values per bronze table, day and column.
-- uses: read_table
SELECT
    table_name,
    dt_ingestao,
    column_name,
    count(*) AS row_count,
    count(*) FILTER (cell IS NULL) AS null_count,
    count(*) FILTER (trim(cell, ' ') = '') AS blank_count,
    count(*) FILTER (trim(cell, ' ') NOT IN ('', cell)) AS padded_count,
    count(DISTINCT cell) AS distinct_count,
    CAST(max(length(cell)) AS INT) AS max_length
FROM (
    SELECT
        'colaboradores' AS table_name,
        dt_ingestao,
        unnest(['id', 'nome', 'idade', 'cargo', 'data_de_admissao', 'area']) AS column_name,
        unnest([CAST(id AS VARCHAR), nome, idade, cargo, data_de_admissao, area]) AS cell
    FROM bronze_colaboradores
    UNION ALL
    SELECT
        'movimentacoes',
        dt_ingestao,
        unnest([
            'colaborador_id', 'tipo_movimentacao', 'data_movimentacao', 'detalhes.cargo',
            'detalhes.area', 'detalhes.cargo_anterior', 'detalhes.novo_cargo',
            'detalhes.area_anterior', 'detalhes.nova_area', 'detalhes.motivo'
        ]),
        unnest([
            CAST(colaborador_id AS VARCHAR), tipo_movimentacao, data_movimentacao, cargo,
            area, cargo_anterior, novo_cargo, area_anterior, nova_area, motivo
        ])
    FROM read_table
)
GROUP BY ALL
