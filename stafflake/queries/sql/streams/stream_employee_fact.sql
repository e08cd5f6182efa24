-- The fact of the snapshot day's employees and all days' events.
-- uses: all_events as events, fact
SELECT * FROM fact
