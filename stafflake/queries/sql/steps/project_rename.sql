-- The raw events under silver's column names.
-- uses: read_table
SELECT colaborador_id AS id, * EXCLUDE (colaborador_id, dt_ingestao) FROM read_table
