SELECT facility_id, claim_month, count(*) AS claim_count, count(DISTINCT claim_id) AS distinct_claims,
       string_agg(claim_id, ', ' ORDER BY claim_id) AS claim_ids
FROM raw_subsidy_claims
GROUP BY ALL
HAVING count(*) > 1
