-- The decoded events of the good responses.
-- uses: stream_ingest_movements
SELECT * EXCLUDE (response_id, item_no, dt_ingestao) FROM stream_ingest_movements
