-- Each employee with a flag that is true if they have a termination, and otherwise null.
-- uses: fact_inputs
SELECT * EXCLUDE (as_of, last_event, event_count) REPLACE (nullif(terminated, false) AS terminated)
FROM fact_inputs
