-- The distinct pairs of old and new role in promotions.
-- uses: trimmed_events
SELECT DISTINCT cargo_anterior AS from_role, novo_cargo AS to_role
FROM trimmed_events
WHERE kind = 'Promoção' AND cargo_anterior IS NOT NULL AND novo_cargo IS NOT NULL
