-- The fact of the last day's employees and all days' events.
-- uses: refreshed_employees as employees, refreshed_events as events, fact
SELECT * FROM fact
