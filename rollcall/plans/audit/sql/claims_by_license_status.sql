SELECT c.operator_id, v.status AS license_status, count(DISTINCT claim_month) AS months,
       min(claim_month) AS first_month, max(claim_month) AS last_month, count(*) AS claim_rows,
       sum(amount)::DECIMAL(22, 2) AS approved_amount
FROM funded_claims c
JOIN license_versions v ON v.operator_id = c.operator_id AND c.month_start BETWEEN v.valid_from AND v.valid_to
WHERE v.status IN ('Expired', 'Probation')
GROUP BY c.operator_id, v.status
