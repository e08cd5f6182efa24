-- Each employee beside the first hire date, last role and last department that the events give.
-- uses: employees, position_history
SELECT employees.*, first_hire, held.cargo AS last_role, held.area AS last_department
FROM employees
LEFT JOIN (SELECT * FROM position_history WHERE valid_to IS NULL) AS held USING (id)
LEFT JOIN (
    SELECT id, min(day) AS first_hire FROM past_events WHERE kind = 'Admissão' GROUP BY id
) USING (id)
