SELECT v.operator_id, enrollment_month, v.capacity AS capacity_in_force, sum(enrolled)::BIGINT AS children_enrolled,
       sum(enrolled)::BIGINT - v.capacity AS excess_children, count(DISTINCT e.facility_id) AS facilities
FROM read_enrollment e
JOIN raw_facilities f ON f.facility_id = e.facility_id
JOIN license_versions v ON v.operator_id = f.operator_id AND e.month_start BETWEEN v.valid_from AND v.valid_to
GROUP BY v.operator_id, enrollment_month, v.capacity
HAVING sum(enrolled) > v.capacity
