-- The raw employee rows without outer spaces in their texts.
SELECT * REPLACE (trim(nome, ' ') AS nome, trim(cargo, ' ') AS cargo, trim(area, ' ') AS area)
FROM bronze_colaboradores
