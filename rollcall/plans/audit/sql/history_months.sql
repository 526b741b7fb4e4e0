-- Each operator's claimed months against the terms in force on their first day.
SELECT m.* EXCLUDE (capacity, license_status, excess), v.valid_from, v.status, v.capacity AS capacity_in_force,
       m.children_claimed - v.capacity AS excess
FROM register_months m
JOIN license_versions v ON v.operator_id = m.operator_id AND m.month_start BETWEEN v.valid_from AND v.valid_to
