-- Starts, exits, headcount and turnover per month.
-- uses: employment_spells
SELECT
    *,
    exits / nullif((headcount + lag(headcount) OVER (ORDER BY month_start)) / 2, 0) AS turnover,
    sum(exits) OVER past_year / nullif(avg(headcount) OVER past_year, 0) AS turnover_12m
FROM (
    SELECT
        month_start,
        count(*) FILTER (start_date >= month_start) AS starts,
        count(*) FILTER (end_date BETWEEN month_start AND last_day(month_start)) AS exits,
        count(id) FILTER (end_date IS NULL OR end_date > last_day(month_start)) AS headcount
    FROM (
        SELECT CAST(range AS DATE) AS month_start
        FROM range(DATE '2016-01-01', DATE '2025-10-01', INTERVAL 1 MONTH)
    )
    LEFT JOIN employment_spells ON start_date <= last_day(month_start)
    GROUP BY month_start
)
WINDOW past_year AS (ORDER BY month_start ROWS 11 PRECEDING)
QUALIFY month_start >= DATE '2017-01-01'
