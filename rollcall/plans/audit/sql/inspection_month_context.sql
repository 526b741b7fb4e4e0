WITH visits AS (
    SELECT inspection_id, operator_id, date_trunc('month', parsed_date)::DATE AS month_start,
           coalesce(lower(trim(finding_summary, ' ')) = 'capacity exceeded', false) AS capacity_finding
    FROM raw_inspections
    JOIN mixed_date_normalisation ON table_name = 'raw_inspections' AND record_id = inspection_id
)
SELECT inspection_id, i.operator_id, strftime(i.month_start, '%Y-%m') AS month, children_claimed,
       v.capacity AS capacity_in_force, capacity_finding,
       CASE WHEN children_claimed IS NULL OR v.capacity IS NULL THEN 'unknown'
            WHEN children_claimed > v.capacity AND capacity_finding THEN 'both'
            WHEN children_claimed > v.capacity THEN 'claims_only'
            WHEN capacity_finding THEN 'inspection_only'
            ELSE 'neither' END AS verdict
FROM visits i
JOIN license_versions v ON v.operator_id = i.operator_id AND i.month_start BETWEEN v.valid_from AND v.valid_to
LEFT JOIN register_months m ON m.operator_id = i.operator_id AND m.month_start = i.month_start
