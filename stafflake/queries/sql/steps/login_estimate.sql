-- Each employee's estimated logins beside their age.
-- uses: profiles
SELECT id, idade, logins_simulados FROM profiles
