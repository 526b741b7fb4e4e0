SELECT 'dim_date' AS dimension, count(*) AS row_count, count(DISTINCT claim_month) AS business_keys FROM dim_date
UNION ALL SELECT 'dim_operator', count(*), count(DISTINCT operator_id) FROM license_versions
UNION ALL SELECT 'dim_facility', count(*), count(DISTINCT facility_id) FROM raw_facilities
