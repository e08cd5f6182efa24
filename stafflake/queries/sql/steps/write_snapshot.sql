-- What the stored snapshots hold: every raw employee row, once.
SELECT * FROM bronze_colaboradores
