-- The events of all days without their repeats.
-- uses: all_events
SELECT * FROM all_events
