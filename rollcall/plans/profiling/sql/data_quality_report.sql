SELECT substr(table_name, 5) AS check_name, row_count FROM table_statistics
UNION ALL SELECT 'capacity_missing', count(*) FROM raw_operators WHERE licensed_capacity IS NULL
UNION ALL SELECT 'negative_enrolled', count(*) FROM read_enrollment WHERE enrolled < 0
UNION ALL SELECT 'zero_enrolled', count(*) FROM read_enrollment WHERE enrolled = 0
UNION ALL SELECT 'subsidized_over_enrolled', count(*) FROM read_enrollment WHERE subsidized > enrolled
UNION ALL SELECT 'amount_not_numeric', count(*) FROM non_numeric_amounts
UNION ALL SELECT 'orphan_facilities', count(*) FROM orphan_records WHERE child_table = 'raw_facilities'
UNION ALL SELECT 'orphan_enrollment', count(*) FROM orphan_records WHERE child_table = 'raw_enrollment'
UNION ALL SELECT 'duplicate_claim_groups', count(*) FROM duplicate_claim_groups
UNION ALL SELECT 'facilities_without_claims', count(*) FROM under_claiming_facilities
