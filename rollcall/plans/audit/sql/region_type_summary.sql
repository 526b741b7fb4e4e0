SELECT spelled_region AS region, operator_type, count(DISTINCT operator_id) AS operators,
       count(DISTINCT facility_id) AS facilities, sum(children)::BIGINT AS total_children_claimed,
       round(avg(capacity)::DECIMAL(38, 9), 1)::DECIMAL(18, 1) AS avg_licensed_capacity
FROM operator_claims
GROUP BY spelled_region, operator_type
