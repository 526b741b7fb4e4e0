SELECT 'raw' AS level, region, count(*) AS operators FROM raw_operators GROUP BY region
UNION ALL SELECT 'normalized', spelled_region, count(*) FROM read_operators GROUP BY spelled_region
UNION ALL SELECT 'mapped', region, count(*) FROM read_operators GROUP BY region
