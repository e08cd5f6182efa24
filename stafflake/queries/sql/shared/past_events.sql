-- The trimmed events dated up to the run day.
-- uses: trimmed_events
SELECT * FROM trimmed_events WHERE day <= DATE '2025-09-24'
