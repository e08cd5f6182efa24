-- The records of the files whose header has each declared column once, with fields found by name.
-- uses: daily_files as export_files, export_fields
WITH headers AS (
    SELECT
        file_id,
        ['id', 'nome', 'idade', 'cargo', 'data_de_admissao', 'area'] AS declared,
        list_transform(fields, lambda name: lower(name)) AS names
    FROM export_fields
    WHERE record_no = 1
),
records AS (
    SELECT file_id, list_transform(
        list_transform(declared, lambda name: fields[list_position(names, name)]),
        lambda field: CASE WHEN NOT list_contains([
            '', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND',
            '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'
        ], field) THEN field END
    ) AS cells
    FROM export_fields JOIN headers USING (file_id)
    WHERE record_no > 1
        AND list_sort(list_filter(names, lambda name: name IN declared)) = list_sort(declared)
)
SELECT
    file_id, cells[1] AS id, cells[2] AS nome, cells[3] AS idade,
    cells[4] AS cargo, cells[5] AS data_de_admissao, cells[6] AS area, dt_ingestao
FROM records JOIN export_files USING (file_id)
