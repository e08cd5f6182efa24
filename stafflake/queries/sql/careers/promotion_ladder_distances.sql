-- The fewest promotions from each role to each other role, by breadth-first search.
-- uses: promotion_links
WITH RECURSIVE paths (from_role, to_role, min_steps) USING KEY (from_role, to_role) AS (
    SELECT from_role, to_role, 1 FROM promotion_links
    UNION ALL
    SELECT DISTINCT paths.from_role, step.to_role, min_steps + 1
    FROM paths JOIN promotion_links AS step ON step.from_role = paths.to_role
    WHERE NOT EXISTS (
        SELECT 1 FROM recurring.paths AS known
        WHERE known.from_role = paths.from_role AND known.to_role = step.to_role
    )
)
SELECT * FROM paths WHERE from_role <> to_role
