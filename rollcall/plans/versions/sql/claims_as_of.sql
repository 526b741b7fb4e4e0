WITH commits AS (
    SELECT row_number() OVER (ORDER BY max(_loaded_at))::INTEGER AS version, max(_loaded_at) AS committed_at
    FROM raw_subsidy_claims
    GROUP BY date_trunc('quarter', _loaded_at)
),
read_points AS (
    SELECT 'timestamp' AS read_point, max(version) AS version FROM commits WHERE committed_at <= '2025-08-15'
    UNION ALL SELECT 'offset', max(version)
    FROM commits WHERE committed_at <= (SELECT max(committed_at) FROM commits) - INTERVAL 60 SECOND
    UNION ALL SELECT 'before_statement', version - 1 FROM commits WHERE version = 2
    UNION ALL SELECT 'current', max(version) FROM commits
)
SELECT read_point, claim_month, version, count(*) AS claim_rows, sum(children)::BIGINT AS children_claimed
FROM read_points
JOIN commits USING (version)
JOIN read_claims ON _loaded_at <= committed_at
GROUP BY ALL
