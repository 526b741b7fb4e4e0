-- The sound records of all claims uploads, with their values as read.
SELECT * EXCLUDE (bare),
       CASE WHEN regexp_full_match(claimed_children, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
            THEN try_cast(round(try_cast(claimed_children AS DECIMAL(38, 20))) AS INTEGER) END AS children,
       CASE WHEN regexp_full_match(bare, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
            THEN try_cast(round(try_cast(bare AS DECIMAL(38, 20)), 2) AS DECIMAL(12, 2)) END AS amount
FROM (SELECT *, regexp_replace(claim_amount, '[$,]', '', 'g') AS bare FROM staged_claims)
