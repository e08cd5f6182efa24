-- Each department's headcount for five years, if the last year kept repeating.
-- uses: projection_days as reporting_days, whereabouts
WITH RECURSIVE moves AS (
    SELECT
        max(area) FILTER (day = DATE '2024-09-24') AS origin,
        max(area) FILTER (day = DATE '2025-09-24') AS destination
    FROM whereabouts
    GROUP BY id
),
shares AS (
    SELECT origin, destination, count(*) / sum(count(*)) OVER (PARTITION BY origin) AS share
    FROM moves
    GROUP BY origin, destination
),
departments AS (
    SELECT
        area,
        (SELECT count(*) FROM moves WHERE destination = area) AS today,
        (SELECT count(*) FROM moves WHERE destination = area AND origin IS NULL) AS entries,
        NOT EXISTS (SELECT 1 FROM moves WHERE origin = area) AS is_new
    FROM (SELECT DISTINCT area FROM whereabouts)
),
years AS (
    SELECT area, 0 AS years_ahead, CAST(today AS DOUBLE) AS headcount FROM departments
    UNION ALL
    SELECT area, years_ahead + 1, sum(people)
    FROM (
        SELECT area, years_ahead, entries + CASE WHEN is_new THEN headcount ELSE 0 END AS people
        FROM years JOIN departments USING (area)
        UNION ALL
        SELECT destination, years_ahead, headcount * share FROM years JOIN shares ON origin = area
    )
    WHERE years_ahead < 5 AND area IS NOT NULL
    GROUP BY area, years_ahead
)
SELECT * FROM years
