-- Raw events, with their date also as a date.
-- uses: read_table
SELECT
    *,
    CASE WHEN regexp_full_match(data_movimentacao, '\d{4}-\d\d-\d\d')
        AND data_movimentacao >= '0001' THEN TRY_CAST(data_movimentacao AS DATE)
    END AS event_date
FROM read_table
