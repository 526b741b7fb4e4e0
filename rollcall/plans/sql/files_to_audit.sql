WITH parents AS (
    SELECT feed, fields[1] AS id, fields[2] AS second_field, upper(trim(fields[4], ' ')) AS spelling, fields[7] AS seats
    FROM staged_records
    WHERE sound AND file_id = latest_file_id
    QUALIFY row_number() OVER (PARTITION BY feed, id ORDER BY last_modified DESC, file_id DESC, line_number DESC) = 1
),
monthly AS (
    SELECT o.id AS operator_id, trim(o.second_field, ' ') AS operator_name, coalesce(a.region, o.spelling) AS region,
           o.seats, claim_month, sum(children)::BIGINT AS children
    FROM read_staged_claims c
    JOIN parents f ON f.feed = 'facilities' AND f.id = c.facility_id
    JOIN parents o ON o.feed = 'operators' AND o.id = f.second_field
    LEFT JOIN region_aliases a ON a.spelling = o.spelling
    WHERE file_id = latest_file_id
      AND regexp_full_match(claim_month, '[0-9]{4}-(0[1-9]|1[0-2])') AND claim_month >= '2025-01'
    GROUP BY ALL
)
SELECT operator_id, operator_name, region,
       CASE WHEN regexp_full_match(seats, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
            THEN try_cast(round(try_cast(seats AS DECIMAL(38, 20))) AS INTEGER) END AS capacity,
       count(*) AS months_in_breach, max(children) AS peak_claimed,
       (sum(children) - count(*) * capacity)::BIGINT AS total_excess_children
FROM monthly
WHERE children > capacity
GROUP BY operator_id, operator_name, region, seats
HAVING count(*) >= 3
