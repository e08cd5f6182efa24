-- What the table holds after appending only new events: each event once.
-- uses: all_events
SELECT * FROM all_events
