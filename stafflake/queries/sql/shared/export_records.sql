-- The records of the CSV export, with the texts that stand for a missing value as null.
-- uses: export_fields
SELECT
    cells[1] AS id, cells[2] AS nome, cells[3] AS idade,
    cells[4] AS cargo, cells[5] AS data_de_admissao, cells[6] AS area
FROM (
    SELECT list_transform(fields, lambda field: CASE WHEN NOT list_contains([
        '', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN',
        '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'
    ], field) THEN field END) AS cells
    FROM export_fields
    WHERE record_no > 1
)
