SELECT region, count(DISTINCT operator_id) AS operators, count(DISTINCT facility_id) AS facilities,
       sum(children)::BIGINT AS total_children_claimed, sum(amount)::DECIMAL(22, 2) AS total_funding,
       round((sum(amount) / nullif(sum(children), 0))::DECIMAL(38, 10), 2)::DECIMAL(22, 2) AS funding_per_child
FROM funded_claims
GROUP BY region
