-- The raw employee rows with an id and a name.
SELECT * FROM bronze_colaboradores WHERE id IS NOT NULL AND nome IS NOT NULL
