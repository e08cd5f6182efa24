-- Each CSV file's header check and its counts of records.
-- uses: export_fields
SELECT
    file_id,
    file_name,
    count(*) FILTER (
        record_no = 1 AND fields = ['id', 'nome', 'idade', 'cargo', 'data_de_admissao', 'area']
    ) = 1 AS header_ok,
    count(*) FILTER (record_no > 1) AS record_count,
    count(*) FILTER (record_no > 1 AND len(fields) < 6) AS short_records,
    count(*) FILTER (record_no > 1 AND len(fields) > 6) AS long_records
FROM employee_files LEFT JOIN export_fields USING (file_id)
GROUP BY file_id, file_name
