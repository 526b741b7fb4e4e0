WITH settings AS (
    SELECT tolerance_pct, unnest([1, 2, 3, 7]) AS min_months FROM (SELECT unnest([0, 5, 10]) AS tolerance_pct)
),
flagged AS (
    SELECT tolerance_pct, min_months, count(*) AS breaches, sum(excess) AS excess
    FROM register_months
    JOIN settings ON 100 * children_claimed > (100 + tolerance_pct)::BIGINT * capacity
    GROUP BY tolerance_pct, min_months, operator_id
    HAVING count(*) >= min_months
)
SELECT tolerance_pct, min_months, count(breaches) AS operators_flagged,
       coalesce(sum(breaches), 0)::BIGINT AS breach_months, coalesce(sum(excess), 0)::BIGINT AS excess_children
FROM settings
LEFT JOIN flagged USING (tolerance_pct, min_months)
GROUP BY ALL
