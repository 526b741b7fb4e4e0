WITH landings AS (
    SELECT facility_id, claim_month, claim_id, min(_loaded_at) AS landed_at
    FROM read_claims
    WHERE facility_id IS NOT NULL AND month_start IS NOT NULL
    GROUP BY ALL
)
SELECT facility_id, claim_month, count(*) AS distinct_claims,
       list(claim_id ORDER BY landed_at, claim_id)[1] AS first_claim_id,
       list(claim_id ORDER BY landed_at, claim_id)[2] AS second_claim_id,
       list(landed_at ORDER BY landed_at)[2] AS detected_at
FROM landings
GROUP BY facility_id, claim_month
HAVING count(*) > 1
