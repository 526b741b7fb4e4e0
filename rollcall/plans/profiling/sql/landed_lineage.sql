-- The lineage of every row of the five landing tables.
SELECT 'raw_operators' AS table_name, _source_file, _loaded_at FROM raw_operators
UNION ALL SELECT 'raw_facilities', _source_file, _loaded_at FROM raw_facilities
UNION ALL SELECT 'raw_enrollment', _source_file, _loaded_at FROM raw_enrollment
UNION ALL SELECT 'raw_subsidy_claims', _source_file, _loaded_at FROM raw_subsidy_claims
UNION ALL SELECT 'raw_inspections', _source_file, _loaded_at FROM raw_inspections
