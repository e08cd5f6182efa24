-- The landed export with its ids read as numbers, and whether each row came with an id.
-- uses: ingest_employees
SELECT
    CASE WHEN regexp_full_match(id, '[\s\v]*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?[\s\v]*')
        THEN TRY_CAST(trunc(TRY_CAST(regexp_extract(id, '[^\s\v]+') AS DECIMAL(38, 18))) AS BIGINT)
    END AS id,
    * EXCLUDE (id),
    landed.id IS NOT NULL AS has_id
FROM ingest_employees AS landed
