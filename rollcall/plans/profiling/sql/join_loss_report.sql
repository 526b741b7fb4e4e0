WITH measured AS (
    SELECT 'raw_subsidy_claims' AS table_name, facility_id, children, amount FROM read_claims
    UNION ALL SELECT 'raw_enrollment', facility_id, enrolled, NULL FROM read_enrollment
)
SELECT table_name,
       CASE WHEN f.facility_id IS NULL THEN 'no_facility'
            WHEN o.operator_id IS NULL THEN 'no_operator'
            WHEN o.capacity IS NULL THEN 'no_capacity'
            ELSE 'assessable' END AS outcome,
       count(*) AS row_count, sum(children)::BIGINT AS children, sum(amount)::DECIMAL(22, 2) AS amount
FROM measured m
LEFT JOIN raw_facilities f ON f.facility_id = m.facility_id
LEFT JOIN read_operators o ON o.operator_id = f.operator_id
GROUP BY ALL
