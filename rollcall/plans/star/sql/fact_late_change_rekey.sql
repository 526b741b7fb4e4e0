WITH old_terms AS (
    SELECT m.operator_id, m.claim_month,
           if(c.change_id IS NULL, m.capacity, c.licensed_capacity) AS old_capacity,
           if(c.change_id IS NULL, m.license_status, c.license_status) AS old_status
    FROM register_months m
    LEFT JOIN license_changes c
           ON c.operator_id = m.operator_id AND c.effective_date <= m.month_start AND c.received_at < '2025-10-01'
    QUALIFY row_number() OVER (
        PARTITION BY m.operator_id, m.claim_month ORDER BY c.effective_date DESC, c.change_id DESC
    ) = 1
)
SELECT operator_id, claim_month, claim_rows, children_claimed, old_capacity, capacity_in_force AS new_capacity,
       old_status, status AS new_status, children_claimed > old_capacity AS was_breach, excess > 0 AS is_breach
FROM history_months
JOIN old_terms USING (operator_id, claim_month)
WHERE old_capacity IS DISTINCT FROM new_capacity OR old_status IS DISTINCT FROM new_status
