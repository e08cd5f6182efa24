-- The export's records with the run date.
-- uses: export_records
SELECT *, '2025-09-24' AS dt_ingestao FROM export_records
