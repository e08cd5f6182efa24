-- The fact rows that differ between the last two ingestion days.
-- uses: backfill_fact
WITH earlier AS (
    SELECT * EXCLUDE (dt_ingestao) FROM backfill_fact WHERE dt_ingestao = '2025-09-22'
),
later AS (
    SELECT * EXCLUDE (dt_ingestao) FROM backfill_fact WHERE dt_ingestao = '2025-09-23'
)
SELECT CASE WHEN id IN (SELECT id FROM earlier) THEN 'update' ELSE 'insert' END AS change_type, *
FROM (FROM later EXCEPT FROM earlier)
UNION ALL
SELECT 'delete', * FROM earlier WHERE id NOT IN (SELECT id FROM later)
