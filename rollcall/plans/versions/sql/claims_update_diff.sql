WITH earlier AS (SELECT * EXCLUDE (_loaded_at, _source_file) FROM raw_subsidy_claims),
later AS (
    SELECT * REPLACE (
        if(claim_status = 'Pending' AND claim_month < '2025-07', 'Approved', claim_status) AS claim_status
    )
    FROM earlier
    WHERE coalesce(claim_status, '') <> 'Rejected'
)
SELECT * EXCLUDE (is_later), count(*) FILTER (NOT is_later) AS rows_before, count(*) FILTER (is_later) AS rows_after
FROM (SELECT *, false AS is_later FROM earlier UNION ALL SELECT *, true FROM later)
GROUP BY ALL
HAVING rows_before <> rows_after
