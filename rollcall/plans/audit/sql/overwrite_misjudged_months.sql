SELECT m.operator_id, claim_month, children_claimed, capacity_in_force, v.capacity AS current_capacity,
       if(children_claimed > v.capacity, 'wrongly_accused', 'missed') AS misjudgment
FROM history_months m
JOIN license_versions v ON v.operator_id = m.operator_id AND v.valid_to = DATE '9999-12-31'
WHERE (children_claimed > capacity_in_force) <> (children_claimed > v.capacity)
