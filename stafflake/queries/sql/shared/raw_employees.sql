-- The landed employee rows, and whether each came with an id.
SELECT *, id IS NOT NULL AS has_id FROM bronze_colaboradores
