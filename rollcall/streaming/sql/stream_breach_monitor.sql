SELECT operator_id, claim_month, capacity_in_force, children_claimed, excess AS excess_children, claim_rows,
       amount_claimed::DECIMAL(22, 2) AS amount_claimed
FROM history_months
WHERE excess > 0
