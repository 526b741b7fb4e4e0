WITH businesses AS (
    SELECT operator_id, group_id, group_size,
           if(bool_or(capacity IS NULL) OVER (PARTITION BY group_id), NULL, group_capacity) AS group_capacity
    FROM linked_operator_groups
    JOIN read_operators USING (operator_id)
    WHERE group_size > 1
)
SELECT group_id, claim_month, sum(m.children_claimed)::BIGINT AS children_claimed,
       count(*) FILTER (excess > 0) AS members_in_breach, group_size, group_capacity,
       CASE WHEN group_capacity IS NULL THEN 'unknown'
            WHEN sum(m.children_claimed) > group_capacity THEN 'group_over'
            ELSE 'spare_elsewhere' END AS verdict
FROM register_months m
JOIN businesses USING (operator_id)
GROUP BY group_id, claim_month, group_size, group_capacity
HAVING bool_or(excess > 0)
