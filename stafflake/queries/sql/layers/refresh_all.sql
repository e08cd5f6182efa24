-- The fact of the raw export and feed.
-- uses: exported_employees as employees, feed_events as events, fact
SELECT * FROM fact
