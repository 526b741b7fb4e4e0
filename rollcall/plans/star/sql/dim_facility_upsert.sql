-- Leaves out: facility_key
SELECT * EXCLUDE (change_id),
       CASE WHEN change_id IS NULL THEN 'kept'
            WHEN facility_id IN (SELECT facility_id FROM raw_facilities) THEN 'overwritten'
            ELSE 'inserted' END AS action
FROM cleaned_facility_rows
QUALIFY row_number() OVER (PARTITION BY facility_id ORDER BY change_id DESC NULLS LAST) = 1
