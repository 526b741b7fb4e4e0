-- DuckDB counts edits in bytes. Against ASCII region names, one byte can stand in for any other letter.
WITH unmapped AS (
    SELECT spelled_region AS spelling, count(*) AS operators
    FROM read_operators
    WHERE spelled_region IS NOT NULL AND spelled_region NOT IN (SELECT unnest([spelling, region]) FROM region_aliases)
    GROUP BY spelled_region
),
known AS (SELECT DISTINCT region FROM region_aliases)
SELECT spelling, operators, region AS suggestion,
       levenshtein(regexp_replace(spelling, '[^ -~]', '?', 'g'), region)::INTEGER AS distance
FROM unmapped
LEFT JOIN known ON levenshtein(regexp_replace(spelling, '[^ -~]', '?', 'g'), region) <= 2
QUALIFY row_number() OVER (PARTITION BY spelling ORDER BY distance, region) = 1
