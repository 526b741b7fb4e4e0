-- Every operator with its values as read.
SELECT operator_id, trim(operator_name, ' ') AS operator_name, operator_type, license_number, license_status,
       upper(trim(o.region, ' ')) AS spelled_region,
       coalesce(a.region, upper(trim(o.region, ' '))) AS region,
       licensed_capacity AS capacity_text,
       CASE WHEN regexp_full_match(licensed_capacity, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
            THEN try_cast(round(try_cast(licensed_capacity AS DECIMAL(38, 20))) AS INTEGER) END AS capacity
FROM raw_operators o
LEFT JOIN region_aliases a ON a.spelling = upper(trim(o.region, ' '))
