-- How often each past risk level was followed by an exit within a year.
-- uses: fact_at_cutoffs
SELECT
    *,
    leavers / employees AS leave_rate,
    leave_rate * sum(employees) OVER same_cutoff / nullif(sum(leavers) OVER same_cutoff, 0) AS lift,
    leavers / nullif(sum(leavers) OVER same_cutoff, 0) AS leaver_share
FROM (
    SELECT cutoff, risco_saida, count(*) AS employees, count(*) FILTER (left_within_year) AS leavers
    FROM fact_at_cutoffs
    GROUP BY ALL
)
WINDOW same_cutoff AS (PARTITION BY cutoff)
