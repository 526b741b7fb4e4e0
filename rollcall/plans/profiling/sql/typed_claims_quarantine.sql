WITH checked AS (
    SELECT *, nullif(concat_ws(',',
        if(claim_month IS NOT NULL AND month_start IS NULL, 'claim_month', NULL),
        if(claimed_children IS NOT NULL AND children IS NULL, 'claimed_children', NULL),
        if(claim_amount IS NOT NULL AND amount IS NULL, 'claim_amount', NULL),
        if(submitted_date IS NOT NULL AND parsed_date IS NULL, 'submitted_date', NULL)), '') AS failed_columns
    FROM read_claims
    LEFT JOIN read_dates ON raw_value = submitted_date
)
SELECT claim_id, facility_id, if(month_start IS NULL, NULL, claim_month) AS claim_month, children AS claimed_children,
       amount AS claim_amount, parsed_date AS submitted_date, claim_status, _source_file AS source_file, failed_columns,
       CASE WHEN failed_columns IS NOT NULL THEN 'uncastable'
            WHEN facility_id IS NULL OR month_start IS NULL OR children IS NULL THEN 'incomplete'
            ELSE 'typed' END AS outcome
FROM checked
