-- The ten active employees whose last movement is oldest.
-- uses: active_in_role
SELECT
    CAST(row_number() OVER (ORDER BY data_ultima_movimentacao, id) AS INT) AS place,
    id, nome, cargo, area, data_ultima_movimentacao, days_in_role
FROM active_in_role
QUALIFY place <= 10
