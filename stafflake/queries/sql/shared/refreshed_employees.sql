-- The cleaned employees of the last day that both bronze tables have.
-- uses: employees_by_day
SELECT *
FROM employees_by_day
WHERE dt_ingestao = (
    SELECT max(dt_ingestao)
    FROM bronze_movimentacoes
    WHERE dt_ingestao IN (SELECT dt_ingestao FROM bronze_colaboradores)
)
