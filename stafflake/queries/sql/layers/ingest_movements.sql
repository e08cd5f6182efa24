-- The feed's events as bronze stores them.
-- uses: read_json_endpoint
SELECT *, '2025-09-24' AS dt_ingestao FROM read_json_endpoint
