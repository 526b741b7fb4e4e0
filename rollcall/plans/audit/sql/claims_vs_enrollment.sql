WITH claimed AS (
    SELECT facility_id, claim_month AS month, count(*) AS claim_rows, sum(children)::BIGINT AS children_claimed
    FROM read_claims
    WHERE facility_id IS NOT NULL AND month_start IS NOT NULL
    GROUP BY ALL
),
eligible AS (
    SELECT facility_id, enrollment_month AS month, count(*) AS enrollment_rows,
           sum(subsidized)::BIGINT AS children_subsidized
    FROM read_enrollment
    WHERE facility_id IS NOT NULL AND month_start IS NOT NULL
    GROUP BY ALL
)
SELECT facility_id, month, children_claimed, children_subsidized, children_claimed - children_subsidized AS difference,
       CASE WHEN claim_rows IS NULL THEN 'no_claim'
            WHEN enrollment_rows IS NULL THEN 'no_enrollment'
            ELSE coalesce(['under', 'match', 'over'][sign(difference) + 2], 'unknown') END AS verdict
FROM claimed
FULL JOIN eligible USING (facility_id, month)
