SELECT claim_id, facility_id, claim_month, claimed_children, claim_amount, submitted_date, claim_status, source_file,
       if(claim_id IN (SELECT claim_id FROM raw_subsidy_claims), 'replaced', 'inserted') AS action
FROM staged_claims
WHERE claim_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY claim_id ORDER BY last_modified DESC, file_id DESC, line_number DESC) = 1
UNION ALL
SELECT claim_id, facility_id, claim_month, claimed_children, claim_amount, submitted_date, claim_status, _source_file,
       'kept'
FROM latest_claim_rows ANTI JOIN staged_claims USING (claim_id)
