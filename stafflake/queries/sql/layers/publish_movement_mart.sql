-- Each distinct event with the keys of its labels, numbered by first day and then by code point.
-- uses: events_by_day
WITH events AS (
    SELECT
        id, tipo_movimentacao, data_movimentacao, first_day,
        nullif(trim(COLUMNS('cargo|area'), ' '), '')
    FROM (
        SELECT * EXCLUDE (dt_ingestao), min(dt_ingestao) AS first_day
        FROM events_by_day
        GROUP BY ALL
    )
),
keys AS (
    SELECT kind, label, row_number() OVER (PARTITION BY kind ORDER BY min(first_day), label) AS key
    FROM (
        SELECT 'role' AS kind, unnest([cargo, cargo_anterior, novo_cargo]) AS label, first_day
        FROM events
        UNION ALL
        SELECT 'area', unnest([area, area_anterior, nova_area]), first_day FROM events
    )
    WHERE label IS NOT NULL
    GROUP BY kind, label
),
roles AS (FROM keys WHERE kind = 'role'),
areas AS (FROM keys WHERE kind = 'area')
SELECT
    id, tipo_movimentacao, data_movimentacao,
    coalesce((SELECT key FROM roles WHERE label = coalesce(novo_cargo, cargo)), 0) AS role_key,
    coalesce((SELECT key FROM roles WHERE label = cargo_anterior), 0) AS old_role_key,
    coalesce((SELECT key FROM areas WHERE label = coalesce(nova_area, area)), 0) AS area_key,
    coalesce((SELECT key FROM areas WHERE label = area_anterior), 0) AS old_area_key
FROM events
