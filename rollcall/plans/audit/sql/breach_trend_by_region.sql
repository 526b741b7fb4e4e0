WITH monthly AS (
    SELECT region, claim_month, month_start, count(*) AS operators_claiming, count(excess) AS operators_assessed,
           count(*) FILTER (excess > 0) AS operators_in_breach,
           coalesce(sum(excess) FILTER (excess > 0), 0)::BIGINT AS excess_children
    FROM history_months
    GROUP BY ALL
)
SELECT m.* EXCLUDE (month_start), m.operators_in_breach - p.operators_in_breach AS breach_change
FROM monthly m
LEFT JOIN monthly p ON p.region IS NOT DISTINCT FROM m.region AND p.month_start + INTERVAL 1 MONTH = m.month_start
