-- Events that left the feed, each beside an equal one with another date that arrived afterwards.
-- They choose in turn, the one with the closest fit first, and no arrival is chosen twice.
-- uses: events_by_day
WITH RECURSIVE sightings AS (
    SELECT
        id,
        tipo_movimentacao,
        to_json(struct_pack(*COLUMNS('^id$|tipo|detalhes|cargo|area|motivo'))) AS rest,
        data_movimentacao AS day,
        CAST(min(dt_ingestao) AS DATE) AS first_seen,
        CAST(max(dt_ingestao) AS DATE) AS last_seen
    FROM events_by_day
    GROUP BY ALL
),
candidates AS (
    SELECT
        gone.rest,
        gone.id,
        gone.tipo_movimentacao,
        gone.day AS old_date,
        sent.day AS new_date,
        CAST(sent.day - gone.day AS INT) AS days_moved,
        CAST(sent.first_seen AS VARCHAR) AS dt_ingestao,
        coalesce(sent.day, DATE '-infinity') AS arrival,
        row_number() OVER (
            ORDER BY sent.first_seen - gone.last_seen, abs(sent.day - gone.day) NULLS LAST,
                gone.last_seen, gone.day NULLS FIRST, sent.day NULLS FIRST, gone.rest
        ) AS fit
    FROM sightings AS gone
    JOIN sightings AS sent ON sent.rest = gone.rest AND sent.first_seen > gone.last_seen
),
turns AS (
    SELECT *, dense_rank() OVER (PARTITION BY rest ORDER BY best_fit) AS turn
    FROM (SELECT *, min(fit) OVER (PARTITION BY rest, old_date) AS best_fit FROM candidates)
),
choices AS (
    SELECT DISTINCT rest, 0 AS turn, CAST(NULL AS BIGINT) AS fit, CAST([] AS DATE[]) AS taken
    FROM turns
    UNION ALL
    SELECT
        turns.rest,
        turns.turn,
        min(turns.fit) FILTER (NOT list_contains(taken, arrival)),
        list_append(taken, arg_min(arrival, turns.fit) FILTER (NOT list_contains(taken, arrival)))
    FROM choices JOIN turns ON turns.rest = choices.rest AND turns.turn = choices.turn + 1
    GROUP BY turns.rest, turns.turn, taken
)
SELECT id, tipo_movimentacao, old_date, new_date, days_moved, dt_ingestao
FROM candidates
WHERE fit IN (SELECT fit FROM choices)
