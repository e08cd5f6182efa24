-- Everyone ever listed, with their latest row and the first and last day that list them.
-- uses: stream_upsert_employees
SELECT
    * EXCLUDE (dt_ingestao),
    (SELECT min(dt_ingestao) FROM employees_by_day WHERE id = newest.id) AS first_seen,
    dt_ingestao AS last_seen,
    dt_ingestao = (SELECT max(dt_ingestao) FROM bronze_colaboradores) AS in_latest
FROM stream_upsert_employees AS newest
