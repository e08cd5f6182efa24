-- Each role with the least role, and the number of roles, that promotions connect it to.
-- uses: fact, promotion_links
WITH RECURSIVE links AS (
    SELECT from_role, to_role FROM promotion_links
    UNION
    SELECT to_role, from_role FROM promotion_links
),
reached (cargo, relative) AS (
    SELECT cargo, cargo FROM (SELECT cargo FROM fact UNION SELECT from_role FROM links)
    UNION
    SELECT cargo, to_role FROM reached JOIN links ON from_role = relative
)
SELECT
    cargo,
    min(relative) AS family,
    count(*) AS family_size,
    (SELECT count(*) FROM fact WHERE cargo = reached.cargo AND status_colaborador = 'Ativo')
        AS active_employees
FROM reached
GROUP BY cargo
