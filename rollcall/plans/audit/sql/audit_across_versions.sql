SELECT operator_id, count(*) AS months_in_breach, count(DISTINCT capacity_in_force) AS capacities_breached,
       sum(excess)::BIGINT AS total_excess_children, max(under_this_capacity) < 3 AS missed_per_capacity
FROM (
    SELECT *, count(*) OVER (PARTITION BY operator_id, capacity_in_force) AS under_this_capacity
    FROM history_months
    WHERE excess > 0
)
GROUP BY operator_id
HAVING count(*) >= 3
