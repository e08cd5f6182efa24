-- The active employees whose last movement has a date.
-- uses: profiles
SELECT * FROM profiles WHERE status_colaborador = 'Ativo' AND days_in_role IS NOT NULL
