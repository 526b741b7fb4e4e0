WITH first_rows AS (
    SELECT *, count(*) OVER (PARTITION BY claim_id) AS landings
    FROM read_claims
    QUALIFY row_number() OVER (
        PARTITION BY claim_id
        ORDER BY _loaded_at, facility_id NULLS FIRST, claim_month NULLS FIRST, claimed_children NULLS FIRST,
                 claim_amount NULLS FIRST, submitted_date NULLS FIRST, claim_status NULLS FIRST
    ) = 1
)
SELECT l.claim_id, l.facility_id, l.claim_month, f.landings, f.children AS original_children,
       l.children AS latest_children, f.amount AS original_amount, l.amount AS latest_amount,
       f.claim_status AS original_status, l.claim_status AS latest_status,
       (l.amount - f.amount)::DECIMAL(13, 2) AS amount_change
FROM first_rows f
JOIN latest_claim_rows l ON l.claim_id = f.claim_id
WHERE (f.children, f.amount, f.claim_status) IS DISTINCT FROM (l.children, l.amount, l.claim_status)
