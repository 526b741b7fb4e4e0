-- The current row of each claim.
SELECT *
FROM read_claims
QUALIFY row_number() OVER (
    PARTITION BY claim_id
    ORDER BY _loaded_at DESC, facility_id DESC NULLS LAST, claim_month DESC NULLS LAST,
             claimed_children DESC NULLS LAST, claim_amount DESC NULLS LAST, submitted_date DESC NULLS LAST,
             claim_status DESC NULLS LAST, _source_file DESC
) = 1
