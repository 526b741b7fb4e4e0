SELECT state, claim_month, count(*) AS claim_rows, count(DISTINCT claim_id) AS distinct_claims,
       sum(amount)::DECIMAL(22, 2) AS total_amount
FROM (SELECT *, unnest(['after_delete', 'before_delete', 'restored']) AS state FROM read_claims)
WHERE state <> 'after_delete' OR claim_month IS NULL OR NOT starts_with(claim_month, '2025-0')
GROUP BY ALL
