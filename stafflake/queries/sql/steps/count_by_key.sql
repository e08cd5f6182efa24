-- The number of events of each id.
-- uses: events
SELECT id, count(*) AS row_count FROM events GROUP BY id
