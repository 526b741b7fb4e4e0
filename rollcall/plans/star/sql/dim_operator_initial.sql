-- Leaves out: operator_key
SELECT operator_id, operator_name, operator_type, region, license_number, license_status,
       capacity AS licensed_capacity, DATE '2025-01-01' AS valid_from, DATE '9999-12-31' AS valid_to, true AS is_current
FROM read_operators
