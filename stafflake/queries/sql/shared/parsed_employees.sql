-- Raw employee rows, with age and hire date also as a number and a date.
-- uses: raw_employees
SELECT
    *,
    CASE WHEN regexp_full_match(idade, '[\s\v]*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?[\s\v]*')
        THEN TRY_CAST(trunc(TRY_CAST(regexp_extract(idade, '[^\s\v]+') AS DECIMAL(38, 18))) AS INT)
    END AS age,
    CASE WHEN regexp_full_match(data_de_admissao, '\d{4}-\d\d-\d\d') AND data_de_admissao >= '0001'
        THEN TRY_CAST(data_de_admissao AS DATE)
    END AS hired
FROM raw_employees
