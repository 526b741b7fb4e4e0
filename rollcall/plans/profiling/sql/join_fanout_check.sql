WITH left_keys(join_name, id, period) AS (
    SELECT 'claims_facilities', facility_id, '' FROM raw_subsidy_claims
    UNION ALL SELECT 'facilities_operators', operator_id, '' FROM raw_facilities
    UNION ALL SELECT 'facilities_inspections', operator_id, '' FROM raw_facilities
    UNION ALL SELECT 'claims_enrollment', facility_id, claim_month FROM raw_subsidy_claims
),
right_keys(join_name, id, period) AS (
    SELECT 'claims_facilities', facility_id, '' FROM raw_facilities
    UNION ALL SELECT 'facilities_operators', operator_id, '' FROM raw_operators
    UNION ALL SELECT 'facilities_inspections', operator_id, '' FROM raw_inspections
    UNION ALL SELECT 'claims_enrollment', facility_id, enrollment_month FROM raw_enrollment
),
matches AS (
    SELECT join_name, count(*) AS matched, sum(partners) AS pairs
    FROM left_keys
    JOIN (SELECT *, count(*) AS partners FROM right_keys GROUP BY ALL) USING (join_name, id, period)
    GROUP BY join_name, id, period
),
checked(join_name) AS (
    VALUES ('claims_facilities'), ('facilities_operators'), ('facilities_inspections'), ('claims_enrollment')
)
SELECT c.join_name,
       (SELECT count(*) FROM left_keys l WHERE l.join_name = c.join_name) AS left_rows,
       (SELECT count(*) FROM right_keys r WHERE r.join_name = c.join_name) AS right_rows,
       coalesce(sum(matched), 0)::BIGINT AS matched_left_rows, coalesce(sum(pairs), 0)::BIGINT AS joined_rows,
       coalesce(max(pairs), 0)::BIGINT AS worst_key_rows, joined_rows > matched_left_rows AS multiplies
FROM checked c
LEFT JOIN matches m ON m.join_name = c.join_name
GROUP BY c.join_name
