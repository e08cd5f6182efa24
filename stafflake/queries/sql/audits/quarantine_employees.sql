-- The raw employee rows with at least one fault.
-- uses: parsed_employees
SELECT
    id, nome, idade, cargo, data_de_admissao, area, dt_ingestao,
    concat_ws(
        ',',
        CASE WHEN id IS NULL THEN 'missing_id' END,
        CASE WHEN nome IS NULL THEN 'missing_name' END,
        CASE WHEN trim(nome, ' ') = '' THEN 'blank_name' END,
        CASE WHEN idade IS NOT NULL AND age IS NULL THEN 'bad_age' END,
        CASE WHEN data_de_admissao IS NOT NULL AND hired IS NULL THEN 'bad_hire_date' END,
        CASE WHEN count(id) OVER (PARTITION BY dt_ingestao, id) > 1 THEN 'repeated_id' END
    ) AS faults,
    id IS NULL OR nome IS NULL AS incomplete
FROM parsed_employees
QUALIFY faults <> ''
