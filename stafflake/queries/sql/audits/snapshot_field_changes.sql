-- The fields that differ between neighbouring exports, and the ids that only one of them has.
-- uses: employees_by_day, export_days
WITH cells AS (
    SELECT
        id, dt_ingestao, day_before, day_after,
        [nome, CAST(idade AS VARCHAR), cargo, CAST(data_de_admissao AS VARCHAR), area] AS texts
    FROM employees_by_day JOIN export_days USING (dt_ingestao)
),
pairs AS (
    SELECT *
    FROM (SELECT id, day_after AS dt_ingestao, texts AS earlier FROM cells WHERE day_after NOT NULL)
    FULL JOIN (SELECT id, dt_ingestao, texts AS later FROM cells WHERE day_before NOT NULL)
    USING (id, dt_ingestao)
)
SELECT *
FROM (
    SELECT
        dt_ingestao,
        id,
        unnest(['nome', 'idade', 'cargo', 'data_de_admissao', 'area']) AS field_name,
        unnest(earlier) AS old_value,
        unnest(later) AS new_value
    FROM pairs
    WHERE earlier IS NOT NULL AND later IS NOT NULL
    UNION ALL
    SELECT
        dt_ingestao,
        id,
        'id',
        CASE WHEN earlier IS NOT NULL THEN CAST(id AS VARCHAR) END,
        CASE WHEN later IS NOT NULL THEN CAST(id AS VARCHAR) END
    FROM pairs
)
WHERE old_value IS DISTINCT FROM new_value
