WITH runs AS (
    SELECT run_month, row_number() OVER (ORDER BY run_month) AS run
    FROM (SELECT DISTINCT strftime(_loaded_at, '%Y-%m') AS run_month FROM raw_subsidy_claims)
),
seen AS (
    SELECT run_month, run, operator_id, sum(children) - capacity AS excess
    FROM runs
    JOIN operator_claims ON strftime(_loaded_at, '%Y-%m') <= run_month
    GROUP BY run_month, run, operator_id, capacity, claim_month
),
flagged AS (
    SELECT run_month, run, operator_id, count(*) AS months_in_breach, sum(excess)::BIGINT AS total_excess_children
    FROM seen
    WHERE excess > 0
    GROUP BY ALL
    HAVING count(*) >= 3
)
SELECT f.* EXCLUDE (run), p.run IS NULL AS newly_flagged
FROM flagged f
LEFT JOIN flagged p ON p.operator_id = f.operator_id AND p.run = f.run - 1
