WITH visits AS (
    SELECT *, max(parsed_date) OVER () AS last_on_file
    FROM raw_inspections
    JOIN read_dates ON raw_value = inspection_date
),
followed AS (
    SELECT v.*, later.parsed_date AS next_visit
    FROM visits v
    ASOF LEFT JOIN visits later ON later.operator_id = v.operator_id AND v.parsed_date < later.parsed_date
    WHERE v.operator_id IS NOT NULL AND trim(v.follow_up_required, ' ') IN ('Y', 'y')
)
SELECT inspection_id, operator_id, parsed_date AS inspection_date, result,
       coalesce(lower(trim(finding_summary, ' ')) = 'capacity exceeded', false) AS capacity_finding, next_visit,
       (coalesce(next_visit, last_on_file) - parsed_date)::INTEGER AS days_waited,
       if(next_visit IS NULL, 'missing', 'late') AS follow_up
FROM followed
WHERE days_waited > 90
