-- The raw employee rows of the snapshot day.
SELECT * FROM bronze_colaboradores WHERE dt_ingestao = '2025-09-23'
