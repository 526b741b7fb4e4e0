SELECT operator_id, claim_month, operator_name, spelled_region AS region, capacity AS licensed_capacity,
       children_claimed
FROM register_months
