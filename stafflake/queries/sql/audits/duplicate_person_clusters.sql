-- Clusters of ids with equal age and hire date and names one edit apart, by comparing all pairs.
-- uses: employees
WITH RECURSIVE people AS (
    SELECT id, idade, data_de_admissao, lower(nome) AS text FROM employees WHERE nome <> ''
),
pairs AS (
    SELECT
        one.id,
        other.id AS partner,
        one.text AS a,
        other.text AS b,
        list_position(
            list_transform(range(1, length(one.text) + 2), lambda i: one.text[i] = other.text[i]),
            false
        ) AS place
    FROM people AS one JOIN people AS other USING (idade, data_de_admissao)
    WHERE one.id <> other.id AND abs(length(one.text) - length(other.text)) <= 1
),
matches AS (
    SELECT id, partner
    FROM pairs
    WHERE a = b OR a[place + 1:] IN (b[place:], b[place + 1:]) OR a[place:] = b[place + 1:]
),
reached (id, partner) AS (
    SELECT id, partner FROM matches
    UNION
    SELECT reached.id, matches.partner FROM reached JOIN matches ON matches.id = reached.partner
)
SELECT id, min(partner) AS cluster_id, count(*) AS cluster_size FROM reached GROUP BY id
