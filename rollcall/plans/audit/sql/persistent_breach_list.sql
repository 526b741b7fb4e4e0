SELECT operator_id, operator_name, months_in_breach, total_excess_children
FROM register_breachers
WHERE months_in_breach >= 3
