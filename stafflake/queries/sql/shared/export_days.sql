-- Each day with an employee export, and the listed days before and after it.
SELECT
    dt_ingestao,
    row_number() OVER in_order AS day_no,
    lag(dt_ingestao) OVER in_order AS day_before,
    lead(dt_ingestao) OVER in_order AS day_after
FROM (SELECT DISTINCT dt_ingestao FROM bronze_colaboradores)
WINDOW in_order AS (ORDER BY dt_ingestao)
