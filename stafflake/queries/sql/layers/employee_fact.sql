-- The fact of the snapshot day.
-- uses: fact
SELECT * FROM fact
