SELECT * EXCLUDE (_loaded_at, _source_file), _loaded_at AS loaded_at, _source_file AS source_file
FROM raw_subsidy_claims
WHERE facility_id IS NOT NULL AND claim_month IS NOT NULL
QUALIFY count(*) OVER (PARTITION BY facility_id, claim_month) > 1
