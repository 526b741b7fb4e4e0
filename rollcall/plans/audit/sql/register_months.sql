-- Each operator's claimed months against the capacity in the register.
SELECT *, children_claimed - capacity AS excess
FROM (
    SELECT operator_id, operator_name, operator_type, spelled_region, region, license_status, capacity,
           claim_month, month_start,
           count(*) AS claim_rows, sum(children)::BIGINT AS children_claimed, sum(amount) AS amount_claimed
    FROM operator_claims
    GROUP BY ALL
)
