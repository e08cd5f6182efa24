-- What the catalog's table holds after publishing: the fact, unchanged.
-- uses: fact
SELECT * FROM fact
