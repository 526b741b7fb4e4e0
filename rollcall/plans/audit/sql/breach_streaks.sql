WITH breaches AS (
    SELECT *, (month_start - INTERVAL 1 MONTH)::DATE
              IS DISTINCT FROM lag(month_start) OVER (PARTITION BY operator_id ORDER BY month_start) AS opens
    FROM history_months
    WHERE excess > 0
),
numbered AS (
    SELECT *, sum(opens::INTEGER) OVER (PARTITION BY operator_id ORDER BY month_start) AS streak FROM breaches
)
SELECT operator_id, min(claim_month) AS first_month, max(claim_month) AS last_month, count(*)::INTEGER AS months,
       sum(excess)::BIGINT AS excess_children
FROM numbered
GROUP BY operator_id, streak
