-- Leaves out: cluster
SELECT operator_id, avg(children_claimed / capacity) AS mean_use, avg((excess > 0)::INTEGER) AS breach_share
FROM register_months
WHERE capacity > 0 AND month_start IS NOT NULL AND children_claimed IS NOT NULL
GROUP BY operator_id
