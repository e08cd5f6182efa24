-- Silver events after a first run on the snapshot day.
-- uses: events
SELECT * FROM events
