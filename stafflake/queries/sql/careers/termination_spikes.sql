-- The months with at least five exits and over three times the prior year's monthly mean.
-- uses: exit_records
SELECT
    *,
    (
        SELECT count(*)
        FROM exit_records
        WHERE area = months.area
            AND exit_date >= month_start - INTERVAL 12 MONTH AND exit_date < month_start
    ) AS prior_exits
FROM (
    SELECT area, CAST(date_trunc('month', exit_date) AS DATE) AS month_start, count(*) AS exits
    FROM exit_records
    GROUP BY ALL
) AS months
WHERE exits >= 5 AND 4 * exits > prior_exits
