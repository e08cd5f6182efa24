-- How often each detail field is filled per event type, against what the type expects.
-- uses: events
SELECT
    tipo_movimentacao,
    field_name,
    list_contains(expects, field_name) AS expected,
    count(*) AS event_count,
    count(*) FILTER (trim(cell, ' ') <> '') AS filled_count,
    CASE WHEN expected THEN event_count - filled_count ELSE filled_count END AS violations
FROM (
    SELECT
        tipo_movimentacao,
        unnest([
            'cargo', 'area', 'cargo_anterior', 'novo_cargo', 'area_anterior', 'nova_area', 'motivo'
        ]) AS field_name,
        unnest([cargo, area, cargo_anterior, novo_cargo, area_anterior, nova_area, motivo]) AS cell
    FROM events
)
JOIN (
    VALUES
        ('Admissão', ['cargo', 'area']),
        ('Promoção', ['cargo_anterior', 'novo_cargo', 'area']),
        ('Transferência', ['area_anterior', 'nova_area', 'cargo']),
        ('Desligamento', ['motivo'])
) AS kinds (tipo_movimentacao, expects) USING (tipo_movimentacao)
GROUP BY tipo_movimentacao, field_name, expects
