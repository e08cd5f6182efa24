-- The share of each quarter's spells that outlasted each horizon.
-- uses: employment_spells
SELECT
    CAST(date_trunc('quarter', start_date) AS DATE) AS cohort_start,
    horizon_days,
    count(*) AS eligible,
    count(*) FILTER (end_date IS NULL OR spell_days > horizon_days) AS retained,
    retained / eligible AS retention
FROM (SELECT *, unnest([90, 365, 730, 1095]) AS horizon_days FROM employment_spells)
WHERE start_date <= DATE '2025-09-24' - horizon_days
GROUP BY cohort_start, horizon_days
