-- Leaves out: operator_key
SELECT operator_id, operator_name, operator_type, region, license_number, status AS license_status,
       v.capacity AS licensed_capacity, valid_from, valid_to, valid_to = DATE '9999-12-31' AS is_current
FROM license_versions v
JOIN read_operators USING (operator_id)
