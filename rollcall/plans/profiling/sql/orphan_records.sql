SELECT 'raw_facilities' AS child_table, facility_id AS record_id, operator_id AS missing_key,
       _source_file AS source_file
FROM raw_facilities ANTI JOIN raw_operators USING (operator_id)
UNION ALL SELECT 'raw_inspections', inspection_id, operator_id, _source_file
FROM raw_inspections ANTI JOIN raw_operators USING (operator_id)
UNION ALL SELECT 'raw_enrollment', enrollment_id, facility_id, _source_file
FROM raw_enrollment ANTI JOIN raw_facilities USING (facility_id)
UNION ALL SELECT 'raw_subsidy_claims', claim_id, facility_id, _source_file
FROM raw_subsidy_claims ANTI JOIN raw_facilities USING (facility_id)
