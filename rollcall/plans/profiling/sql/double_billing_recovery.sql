WITH approved AS (
    SELECT *, row_number() OVER (PARTITION BY facility_id, claim_month ORDER BY claim_id) = 1 AS original
    FROM latest_claim_rows
    WHERE claim_status = 'Approved' AND facility_id IS NOT NULL AND month_start IS NOT NULL
)
SELECT facility_id, claim_month, count(*) AS approved_claims, min(claim_id) AS original_claim_id,
       max(amount) FILTER (original) AS original_amount,
       (sum(amount) FILTER (NOT original))::DECIMAL(22, 2) AS recoverable_amount,
       count(*) FILTER (NOT original AND amount IS NULL) AS unpriced_claims
FROM approved
GROUP BY facility_id, claim_month
HAVING count(*) > 1
