SELECT operator_id, claim_month, capacity_in_force, valid_from, children_claimed FROM history_months
