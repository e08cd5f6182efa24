-- Each department's flows per quarter: hires and exits from the spells, transfers from the events,
-- and the change in headcount from each id's department on every day that could change it.
-- uses: employment_spells, position_history
WITH transfers AS (
    SELECT id, day, nova_area AS destination, area_anterior
    FROM past_events
    WHERE kind = 'Transferência' AND nova_area IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY id, day ORDER BY nova_area, area_anterior NULLS FIRST
    )
),
turning_days AS (
    SELECT id, unnest([start_date, end_date]) AS day FROM employment_spells
    UNION SELECT id, valid_from FROM position_history
    UNION SELECT id, day FROM transfers
),
states AS (
    SELECT
        turn.day,
        coalesce(held.area, employees.area, 'Não Informada') AS department,
        start_date = turn.day AS is_hire,
        end_date = turn.day AS is_exit,
        CASE WHEN spell.id IS NOT NULL AND is_exit IS NOT TRUE THEN department END AS today,
        lag(today) OVER (PARTITION BY turn.id ORDER BY turn.day) AS yesterday,
        CASE WHEN spell.id IS NOT NULL THEN transfers.destination END AS destination,
        coalesce(area_anterior, yesterday) AS origin
    FROM turning_days AS turn
    ASOF LEFT JOIN position_history AS held ON held.id = turn.id AND turn.day >= held.valid_from
    LEFT JOIN employment_spells AS spell ON spell.id = turn.id
        AND turn.day BETWEEN start_date AND coalesce(end_date, DATE 'infinity')
    LEFT JOIN transfers ON transfers.id = turn.id AND transfers.day = turn.day
    LEFT JOIN employees ON employees.id = turn.id
    WHERE turn.day IS NOT NULL
),
entries AS (
    SELECT day, if(origin <> destination, origin, department) AS area, 1 AS hires
    FROM states WHERE is_hire
    UNION ALL BY NAME
    SELECT day, destination AS area, 1 AS transfers_in FROM states WHERE origin <> destination
    UNION ALL BY NAME
    SELECT day, origin AS area, 1 AS transfers_out FROM states WHERE origin <> destination
    UNION ALL BY NAME
    SELECT day, department AS area, 1 AS exits FROM states WHERE is_exit
    UNION ALL BY NAME
    SELECT day, unnest([yesterday, today]) AS area, unnest([-1, 1]) AS net FROM states
),
flows AS (
    SELECT
        area,
        CAST(date_trunc('quarter', day) AS DATE) AS quarter_start,
        CAST(coalesce(sum(COLUMNS('hires|transfers|exits|net')), 0) AS BIGINT)
    FROM entries
    WHERE area IS NOT NULL
    GROUP BY ALL
)
SELECT
    area, quarter_start, closing - net AS opening, hires, transfers_in, transfers_out, exits,
    net - hires - transfers_in + transfers_out + exits AS corrections, closing
FROM (
    SELECT *, CAST(sum(net) OVER (PARTITION BY area ORDER BY quarter_start) AS BIGINT) AS closing
    FROM flows
)
WHERE hires + transfers_in + transfers_out + exits > 0 OR net <> 0
