SELECT c.operator_id, c.claim_month, c._source_file AS source_file, count(*) AS claim_rows,
       sum(c.children)::BIGINT AS children_claimed, max(c._loaded_at) AS last_loaded_at,
       m.children_claimed AS month_total
FROM operator_claims c
JOIN register_months m ON m.operator_id = c.operator_id AND m.claim_month IS NOT DISTINCT FROM c.claim_month
JOIN register_breachers b ON b.operator_id = c.operator_id
WHERE m.excess > 0 AND b.months_in_breach >= 3
GROUP BY ALL
