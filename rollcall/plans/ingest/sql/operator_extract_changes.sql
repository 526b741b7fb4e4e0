WITH last_records AS (
    SELECT fields[1] AS operator_id, upper(trim(fields[4], ' ')) AS spelling, fields[7] AS seats, fields
    FROM staged_records
    WHERE feed = 'operators' AND sound AND file_id = latest_file_id AND fields[1] IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY operator_id ORDER BY last_modified DESC, file_id DESC, line_number DESC) = 1
),
compared AS (
    SELECT e.operator_id, o.operator_id IS NULL AS is_new_operator,
           unnest(['operator_name', 'operator_type', 'region', 'license_number', 'license_status', 'licensed_capacity'])
               AS column_name,
           unnest([operator_name, operator_type, o.region, license_number, v.status, v.capacity::VARCHAR])
               AS recorded_value,
           unnest([
               trim(fields[2], ' '), fields[3], coalesce(a.region, e.spelling), fields[5], fields[6],
               CASE WHEN regexp_full_match(seats, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
                    THEN try_cast(round(try_cast(seats AS DECIMAL(38, 20))) AS INTEGER)::VARCHAR END
           ]) AS extract_value
    FROM last_records e
    LEFT JOIN region_aliases a ON a.spelling = e.spelling
    LEFT JOIN read_operators o ON o.operator_id = e.operator_id
    LEFT JOIN license_versions v ON v.operator_id = e.operator_id AND v.valid_to = DATE '9999-12-31'
)
SELECT * FROM compared WHERE recorded_value IS DISTINCT FROM extract_value
