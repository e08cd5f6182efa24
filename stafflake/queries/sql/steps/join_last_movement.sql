-- Each employee with the date of their latest event.
-- uses: fact_inputs
SELECT * EXCLUDE (as_of, event_count, terminated) FROM fact_inputs
