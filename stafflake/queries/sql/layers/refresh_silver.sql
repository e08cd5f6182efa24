-- Silver events after all runs, and whether each belongs to a current employee.
-- uses: refreshed_employees, refreshed_events
SELECT *, id IN (SELECT id FROM refreshed_employees) AS known_employee FROM refreshed_events
