-- Leaves out: recommendation
SELECT 'CONFIRMED' AS severity, 'persistent_breach' AS finding, count(*) AS affected
FROM register_breachers WHERE months_in_breach >= 3
UNION ALL
SELECT 'QUESTION', 'incidental_breach', count(*) FROM register_breachers WHERE months_in_breach < 3
UNION ALL
SELECT 'BLOCKED', 'capacity_unknown', count(*) FROM read_operators WHERE capacity IS NULL
UNION ALL
SELECT 'INTEGRITY', 'orphan_facility', count(*) FROM orphan_records WHERE child_table = 'raw_facilities'
UNION ALL
SELECT 'INTEGRITY', 'duplicate_claim', count(*) FROM duplicate_claim_groups
UNION ALL
SELECT 'INTEGRITY', 'orphan_enrollment', count(*)
FROM (SELECT DISTINCT missing_key FROM orphan_records WHERE child_table = 'raw_enrollment')
UNION ALL
SELECT 'UNDER-CLAIMING', 'no_claims', count(*) FROM under_claiming_facilities
