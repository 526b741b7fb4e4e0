-- Leaves out: operator_key, facility_key
SELECT claim_id, (year(month_start) * 100 + month(month_start))::INTEGER AS date_key, children AS claimed_children,
       amount AS claim_amount, claim_status,
       count(*) OVER (PARTITION BY c.facility_id, claim_month) > 1 AS is_duplicate_grain,
       f.facility_id, v.operator_id, v.valid_from, v.capacity AS capacity_in_force
FROM read_claims c
LEFT JOIN raw_facilities f ON f.facility_id = c.facility_id
LEFT JOIN license_versions v ON v.operator_id = f.operator_id AND month_start BETWEEN v.valid_from AND v.valid_to
