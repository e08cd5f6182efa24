-- Each employee's status beside their termination flag.
-- uses: profiles
SELECT id, terminated, status_colaborador FROM profiles
