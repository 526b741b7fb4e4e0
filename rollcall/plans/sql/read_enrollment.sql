-- Every enrollment row with its values as read. month_start is null for an invalid month.
SELECT *,
       CASE WHEN regexp_full_match(enrolled_count, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
            THEN try_cast(round(try_cast(enrolled_count AS DECIMAL(38, 20))) AS INTEGER) END AS enrolled,
       CASE WHEN regexp_full_match(subsidized_count, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
            THEN try_cast(round(try_cast(subsidized_count AS DECIMAL(38, 20))) AS INTEGER) END AS subsidized,
       CASE WHEN regexp_full_match(enrollment_month, '[0-9]{4}-[0-9]{2}') AND enrollment_month >= '0001'
            THEN try_cast(enrollment_month || '-01' AS DATE) END AS month_start
FROM raw_enrollment
