WITH priced AS (
    SELECT operator_id, enrollment_month AS month, sum(subsidized::BIGINT * rate)::DECIMAL(22, 2) AS expected_amount,
           count(*) FILTER (subsidized IS NULL OR rate IS NULL) AS unpriced
    FROM read_enrollment
    JOIN raw_facilities USING (facility_id)
    JOIN raw_operators USING (operator_id)
    LEFT JOIN rate_card USING (age_band)
    WHERE month_start IS NOT NULL
    GROUP BY ALL
),
claimed AS (
    SELECT operator_id, claim_month AS month, amount_claimed::DECIMAL(22, 2) AS claimed_amount
    FROM register_months
    WHERE month_start IS NOT NULL
)
SELECT operator_id, month, expected_amount, coalesce(unpriced, 0) AS unpriced_rows, claimed_amount,
       (claimed_amount - expected_amount)::DECIMAL(22, 2) AS variance
FROM priced
FULL JOIN claimed USING (operator_id, month)
