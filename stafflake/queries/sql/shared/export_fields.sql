-- Each record of each CSV file as a list of unquoted fields; the header is record 1.
-- uses: export_files
WITH lines AS (
    SELECT file_id, list_filter(
        regexp_extract_all(
            regexp_replace(csv_text, '^\x{FEFF}', '') || chr(10), '((?:"[^"]*"|[^"\n])*?)\r?\n', 1
        ),
        lambda line: trim(line, ' ') <> ''
    ) AS records
    FROM export_files
)
SELECT file_id, record_no, list_transform(
    regexp_extract_all(line || ',', '((?:"[^"]*"|[^",])*),', 1),
    lambda field: CASE WHEN field LIKE '"%' THEN replace(field[2:-2], '""', '"') ELSE field END
) AS fields
FROM (
    SELECT file_id, unnest(records) AS line, generate_subscripts(records, 1) AS record_no FROM lines
)
