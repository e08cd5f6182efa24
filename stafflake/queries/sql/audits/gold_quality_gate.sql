-- The fact rows that fail each check, which passes up to 2% of them.
-- uses: fact
SELECT check_name, failing_rows, total_rows, failing_rows * 50 <= total_rows AS passed
FROM (
    SELECT
        count(*) AS total_rows,
        count(*) FILTER (nome = '') AS empty_name,
        count(*) FILTER (cargo IN ('', 'Não Informado')) AS unknown_role,
        count(*) FILTER (area IN ('', 'Não Informada')) AS unknown_department,
        count(*) FILTER (idade IS NULL) AS missing_age,
        count(*) FILTER (idade < 14 OR idade > 100) AS implausible_age,
        count(*) FILTER (data_ultima_movimentacao IS NULL) AS missing_date,
        count(*) FILTER (data_ultima_movimentacao > DATE '2025-09-24') AS future_date
    FROM fact
) UNPIVOT (failing_rows FOR check_name IN (COLUMNS(* EXCLUDE (total_rows))))
