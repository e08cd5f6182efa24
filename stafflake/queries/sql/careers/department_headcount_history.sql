-- Headcount per quarter end and department, and its change since the quarter before.
-- uses: whereabouts
WITH counts AS (SELECT day, area, count(*) AS headcount FROM whereabouts GROUP BY ALL)
SELECT
    later.day AS quarter_end,
    later.area,
    later.headcount,
    later.headcount - coalesce(earlier.headcount, 0) AS net_change
FROM counts AS later
LEFT JOIN counts AS earlier
    ON earlier.area = later.area AND earlier.day = last_day(later.day - INTERVAL 3 MONTH)
WHERE later.day >= DATE '2017-03-31'
