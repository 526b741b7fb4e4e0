SELECT claim_id, claim_amount, _source_file AS source_file, amount AS cleaned_amount
FROM read_claims
WHERE NOT regexp_full_match(claim_amount, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
