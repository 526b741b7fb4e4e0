WITH breaches AS (
    SELECT *, round((children_claimed / nullif(capacity, 0))::DECIMAL(38, 12), 2) AS ratio
    FROM register_months
    WHERE excess > 0
)
SELECT operator_id, operator_name, operator_type, spelled_region AS region, license_status,
       capacity AS licensed_capacity, count(*) AS months_in_breach, max(children_claimed) AS peak_claimed,
       max(excess) AS peak_excess, round(avg(ratio)::DECIMAL(38, 9), 2)::DECIMAL(18, 2) AS avg_capacity_ratio,
       coalesce(string_agg(claim_month, ', ' ORDER BY claim_month), '') AS breach_months
FROM breaches
GROUP BY ALL
