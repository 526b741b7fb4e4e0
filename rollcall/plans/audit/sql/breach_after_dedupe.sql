WITH bases AS (
    SELECT 'all' AS basis, facility_id, claim_month, children FROM read_claims
    UNION ALL
    SELECT 'current', facility_id, claim_month, children FROM latest_claim_rows
    UNION ALL
    SELECT 'paid', facility_id, claim_month, children
    FROM latest_claim_rows
    WHERE claim_status = 'Approved'
    QUALIFY row_number() OVER (PARTITION BY facility_id, claim_month ORDER BY claim_id) = 1
),
breaches AS (
    SELECT basis, operator_id
    FROM bases
    JOIN raw_facilities USING (facility_id)
    JOIN read_operators USING (operator_id)
    GROUP BY basis, operator_id, capacity, claim_month
    HAVING sum(children) > capacity
)
SELECT operator_id, count(*) FILTER (basis = 'all') AS months_all,
       count(*) FILTER (basis = 'current') AS months_current, count(*) FILTER (basis = 'paid') AS months_paid,
       months_all >= 3 AND months_paid >= 3 AS finding_holds
FROM breaches
GROUP BY operator_id
