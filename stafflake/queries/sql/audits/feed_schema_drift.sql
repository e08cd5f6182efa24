-- The keys and JSON types of the feed's events, down into detalhes.
-- uses: feed_objects
SELECT
    key_path,
    CASE kind
        WHEN 'VARCHAR' THEN 'string'
        WHEN 'BIGINT' THEN 'number'
        WHEN 'UBIGINT' THEN 'number'
        WHEN 'DOUBLE' THEN 'number'
        ELSE lower(kind)
    END AS json_type,
    count(*) AS occurrences,
    key_path IN (
        'colaborador_id', 'tipo_movimentacao', 'data_movimentacao', 'detalhes', 'detalhes.cargo',
        'detalhes.area', 'detalhes.cargo_anterior', 'detalhes.novo_cargo',
        'detalhes.area_anterior', 'detalhes.nova_area', 'detalhes.motivo'
    ) AS declared
FROM (
    SELECT unnest(json_keys(item)) AS key_path, unnest(json_type(item, '$.*')) AS kind
    FROM feed_objects
    UNION ALL
    SELECT
        'detalhes.' || unnest(json_keys(item, '$.detalhes')),
        unnest(json_type(item, '$.detalhes.*'))
    FROM feed_objects
    WHERE json_type(item, '$.detalhes') = 'OBJECT'
)
GROUP BY ALL
