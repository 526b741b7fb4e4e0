-- The claim rows that reach a listed operator.
SELECT c.*, o.*
FROM read_claims c
JOIN raw_facilities f ON f.facility_id = c.facility_id
JOIN read_operators o ON o.operator_id = f.operator_id
