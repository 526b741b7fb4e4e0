SELECT min(claim_month) AS first_month, max(claim_month) AS last_month,
       count(DISTINCT claim_month) AS distinct_months, count(DISTINCT facility_id) AS facilities_claiming
FROM raw_subsidy_claims
