-- Every claim row with its values as read. month_start is null for an invalid month.
SELECT * EXCLUDE (bare),
       CASE WHEN regexp_full_match(claimed_children, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
            THEN try_cast(round(try_cast(claimed_children AS DECIMAL(38, 20))) AS INTEGER) END AS children,
       CASE WHEN regexp_full_match(bare, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
            THEN try_cast(round(try_cast(bare AS DECIMAL(38, 20)), 2) AS DECIMAL(12, 2)) END AS amount,
       CASE WHEN regexp_full_match(claim_month, '[0-9]{4}-[0-9]{2}') AND claim_month >= '0001'
            THEN try_cast(claim_month || '-01' AS DATE) END AS month_start
FROM (SELECT *, regexp_replace(claim_amount, '[$,]', '', 'g') AS bare FROM raw_subsidy_claims)
