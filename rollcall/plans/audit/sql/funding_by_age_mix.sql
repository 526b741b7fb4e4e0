WITH priced AS (
    SELECT region, sum(subsidized::BIGINT * rate) / nullif(sum(subsidized), 0) AS per_child
    FROM read_enrollment
    JOIN (SELECT DISTINCT facility_id, month_start, region FROM funded_claims) USING (facility_id, month_start)
    JOIN rate_card USING (age_band)
    GROUP BY region
)
SELECT f.region, total_children_claimed AS children_claimed, funding_per_child,
       round(per_child::DECIMAL(38, 10), 2)::DECIMAL(22, 2) AS card_per_child,
       (funding_per_child - card_per_child)::DECIMAL(22, 2) AS unexplained_per_child
FROM funding_by_region_view f
LEFT JOIN priced p ON p.region IS NOT DISTINCT FROM f.region
