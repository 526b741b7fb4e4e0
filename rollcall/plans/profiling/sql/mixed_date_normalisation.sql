WITH dated AS (
    SELECT 'raw_operators' AS table_name, operator_id AS record_id, license_start_date AS raw_value FROM raw_operators
    UNION ALL SELECT 'raw_facilities', facility_id, opened_date FROM raw_facilities
    UNION ALL SELECT 'raw_enrollment', enrollment_id, record_created FROM raw_enrollment
    UNION ALL SELECT 'raw_subsidy_claims', claim_id, submitted_date FROM raw_subsidy_claims
    UNION ALL SELECT 'raw_inspections', inspection_id, inspection_date FROM raw_inspections
)
SELECT dated.*, coalesce(date_form, if(raw_value IS NULL, 'missing', 'unreadable')) AS date_form, parsed_date
FROM dated
LEFT JOIN read_dates USING (raw_value)
