-- The ids with a termination.
-- uses: filter_event_type
SELECT DISTINCT id, true AS flagged FROM filter_event_type
