SELECT facility_id, facility_name, operator_name, count(DISTINCT enrollment_month) AS months_with_enrollment,
       sum(subsidized)::BIGINT AS total_subsidized_children
FROM raw_facilities
JOIN read_enrollment USING (facility_id)
LEFT JOIN raw_operators USING (operator_id)
WHERE facility_id NOT IN (SELECT facility_id FROM raw_subsidy_claims WHERE facility_id IS NOT NULL)
GROUP BY ALL
