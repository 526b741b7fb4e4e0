-- Operators with any month above the capacity in the register.
SELECT operator_id, operator_name, region, capacity,
       count(*) AS months_in_breach, sum(excess)::BIGINT AS total_excess_children,
       round(sum(amount_claimed::DOUBLE * excess / nullif(children_claimed, 0))::DECIMAL(38, 8), 2)::DOUBLE AS value
FROM register_months
WHERE excess > 0
GROUP BY ALL
