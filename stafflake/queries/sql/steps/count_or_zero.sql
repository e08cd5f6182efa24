-- Each employee's movement count beside the joined count.
-- uses: profiles
SELECT id, event_count, total_movimentacoes FROM profiles
