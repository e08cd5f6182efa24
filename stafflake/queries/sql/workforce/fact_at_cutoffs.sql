-- The risk inputs of those employed at four past dates, and whether they left within a year.
-- uses: employees, events
SELECT
    cutoff,
    id,
    CAST(CASE WHEN idade BETWEEN 14 AND 100 THEN idade - (2025 - year(cutoff)) END AS INT) AS age,
    CAST(cutoff - data_de_admissao AS INT) AS tenure_days,
    count(*) FILTER (data_movimentacao <= cutoff) AS movements,
    CAST(cutoff - coalesce(
        max(data_movimentacao) FILTER (data_movimentacao <= cutoff), data_de_admissao
    ) AS INT) AS days_in_role,
    CASE
        WHEN days_in_role > 1095 AND movements = 0 THEN 'Alto'
        WHEN days_in_role > 730 AND movements <= 1 THEN 'Médio'
        ELSE 'Baixo'
    END AS risco_saida,
    count(*) FILTER (
        tipo_movimentacao = 'Desligamento' AND data_movimentacao - cutoff BETWEEN 1 AND 365
    ) > 0 AS left_within_year
FROM (SELECT *, make_date(unnest([2021, 2022, 2023, 2024]), 9, 24) AS cutoff FROM employees)
LEFT JOIN events USING (id)
WHERE data_de_admissao <= cutoff
GROUP BY cutoff, id, idade, data_de_admissao
HAVING count(*) FILTER (tipo_movimentacao = 'Desligamento' AND data_movimentacao <= cutoff) = 0
