SELECT grouping(region, operator_type, quarter)::INTEGER AS rolled_up, region, operator_type, quarter,
       count(DISTINCT operator_id) AS operators, sum(children)::BIGINT AS children,
       sum(amount)::DECIMAL(22, 2) AS funding,
       round((sum(amount) / nullif(sum(children), 0))::DECIMAL(38, 10), 2)::DECIMAL(22, 2) AS funding_per_child
FROM (SELECT *, year(month_start) || '-Q' || quarter(month_start) AS quarter FROM funded_claims)
GROUP BY CUBE (region, operator_type, quarter)
