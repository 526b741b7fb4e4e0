WITH extracted AS (
    SELECT fields[1] AS operator_id, trim(fields[2], ' ') AS operator_name, fields[6] AS status,
           coalesce(a.region, upper(trim(fields[4], ' '))) AS region, last_modified::DATE AS day,
           CASE WHEN regexp_full_match(fields[7], ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
                THEN try_cast(round(try_cast(fields[7] AS DECIMAL(38, 20))) AS INTEGER) END AS capacity
    FROM staged_records
    LEFT JOIN region_aliases a ON a.spelling = upper(trim(fields[4], ' '))
    WHERE feed = 'operators' AND sound AND fields[1] IS NOT NULL AND file_id = latest_file_id
    QUALIFY row_number() OVER (PARTITION BY fields[1] ORDER BY last_modified DESC, file_id DESC, line_number DESC) = 1
),
described AS (
    SELECT operator_id, operator_name, region FROM extracted
    UNION ALL
    SELECT operator_id, operator_name, region FROM read_operators ANTI JOIN extracted USING (operator_id)
),
stated AS (
    SELECT operator_id, '-infinity'::DATE AS day, 0 AS rank, 0 AS change_id, capacity, license_status AS status
    FROM read_operators
    UNION ALL
    SELECT operator_id, '-infinity'::DATE, 0, 0, capacity, status
    FROM extracted ANTI JOIN read_operators USING (operator_id)
    UNION ALL
    SELECT operator_id, effective_date, 1, change_id, licensed_capacity, license_status FROM license_changes
    UNION ALL
    SELECT operator_id, day, 2, 0, capacity, status FROM extracted
),
daily AS (
    SELECT operator_id, greatest(day, DATE '2025-01-01') AS valid_from, capacity, status
    FROM stated
    QUALIFY row_number() OVER (PARTITION BY operator_id, valid_from ORDER BY day DESC, rank DESC, change_id DESC) = 1
),
starts AS (
    SELECT *
    FROM daily
    WINDOW timeline AS (PARTITION BY operator_id ORDER BY valid_from)
    QUALIFY row_number() OVER timeline = 1
         OR capacity IS DISTINCT FROM lag(capacity) OVER timeline
         OR status IS DISTINCT FROM lag(status) OVER timeline
),
spans AS (
    SELECT *,
           coalesce(lead(valid_from) OVER (PARTITION BY operator_id ORDER BY valid_from) - 1, '9999-12-31') AS valid_to
    FROM starts
),
owners AS (
    SELECT facility_id, operator_id
    FROM (SELECT facility_id, operator_id, change_id FROM facility_changes
          UNION ALL SELECT facility_id, operator_id, NULL FROM raw_facilities)
    QUALIFY row_number() OVER (PARTITION BY facility_id ORDER BY change_id DESC NULLS LAST) = 1
),
claimed AS (
    SELECT operator_id, try_cast(claim_month || '-01' AS DATE) AS month_start
    FROM raw_subsidy_claims
    JOIN owners USING (facility_id)
    WHERE regexp_full_match(claim_month, '[0-9]{4}-(0[1-9]|1[0-2])')
)
SELECT s.operator_id, valid_from, valid_to, valid_to = '9999-12-31' AS is_current, capacity AS licensed_capacity,
       status AS license_status, operator_name, region, count(month_start) AS claim_rows
FROM spans s
JOIN described d ON d.operator_id = s.operator_id
LEFT JOIN claimed c ON c.operator_id = s.operator_id AND month_start BETWEEN valid_from AND valid_to
GROUP BY ALL
