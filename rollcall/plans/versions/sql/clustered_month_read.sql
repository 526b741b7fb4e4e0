SELECT * EXCLUDE (_loaded_at, _source_file), _source_file AS source_file, _loaded_at AS loaded_at
FROM raw_subsidy_claims
WHERE claim_month = '2025-07'
