WITH arrivals AS (
    SELECT year(month_start) * 100 + month(month_start) AS month_key, max(_loaded_at) >= '2026-01-01' AS reloaded
    FROM read_claims
    GROUP BY month_key
)
SELECT date_key, count(*) AS claim_rows, count(operator_id) AS has_operator,
       count(*) FILTER (is_duplicate_grain) AS duplicate_grain_rows,
       sum(claim_amount)::DECIMAL(22, 2) AS total_amount, reloaded
FROM fact_claims_build
JOIN arrivals ON month_key IS NOT DISTINCT FROM date_key
GROUP BY date_key, reloaded
