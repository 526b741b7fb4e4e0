-- The claim rows that count as approved funding.
SELECT * FROM operator_claims WHERE claim_status = 'Approved' AND month_start >= DATE '2025-01-01'
