-- Per role left, the days from the previous hire or promotion to a promotion.
-- uses: past_events
SELECT
    promoted.cargo_anterior,
    count(*) AS promotions,
    avg(promoted.day - earlier.day) AS mean_days,
    quantile_cont(promoted.day - earlier.day, 0.5) AS median_days
FROM (SELECT * FROM past_events WHERE kind = 'Promoção') AS promoted
ASOF JOIN (
    SELECT DISTINCT id, day FROM past_events WHERE kind IN ('Admissão', 'Promoção')
) AS earlier ON promoted.id = earlier.id AND promoted.day > earlier.day
GROUP BY ALL
