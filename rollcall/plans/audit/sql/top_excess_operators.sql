SELECT operator_id, region,
       row_number() OVER (PARTITION BY region ORDER BY total_excess_children DESC, operator_id)::INTEGER AS place,
       operator_name, months_in_breach, total_excess_children
FROM register_breachers
QUALIFY place <= 30
