-- Silver events after all days have streamed in.
-- uses: all_events
SELECT * FROM all_events
