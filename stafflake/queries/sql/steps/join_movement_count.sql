-- Each employee with the number of their events.
-- uses: fact_inputs
SELECT * EXCLUDE (as_of, last_event, terminated) FROM fact_inputs
