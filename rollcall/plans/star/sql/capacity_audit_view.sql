SELECT operator_id, operator_name, region, capacity_in_force, count(*) AS months_in_breach,
       max(children_claimed) AS peak_claimed, sum(excess)::BIGINT AS total_excess_children,
       round(sum(amount_claimed::DOUBLE * excess / nullif(children_claimed, 0))::DECIMAL(38, 8), 2)::DOUBLE
           AS est_excess_value
FROM history_months
WHERE excess > 0
GROUP BY ALL
HAVING count(*) >= 3
