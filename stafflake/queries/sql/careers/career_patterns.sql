-- Each sequence of three consecutive event types up to the run day.
-- uses: career_steps
SELECT
    one.kind AS first_type,
    two.kind AS second_type,
    three.kind AS third_type,
    count(*) AS occurrences,
    count(DISTINCT one.id) AS id_count,
    avg(three.day - one.day) AS mean_days
FROM career_steps AS one
JOIN career_steps AS two ON two.id = one.id AND two.step = one.step + 1
JOIN career_steps AS three ON three.id = one.id AND three.step = one.step + 2
WHERE three.day <= DATE '2025-09-24'
GROUP BY ALL
