WITH lists(column_name, codes) AS (
    VALUES ('operator_type', ['Non-Profit', 'Private', 'Municipal', 'School Board']),
           ('license_status', ['Active', 'Probation', 'Expired']),
           ('age_band', ['Infant', 'Toddler', 'Preschool', 'Kindergarten', 'School-Age']),
           ('claim_status', ['Approved', 'Pending', 'Rejected']),
           ('result', ['Pass', 'Conditional', 'Fail']),
           ('follow_up_required', ['Y', 'N'])
),
counted AS (SELECT column_name, cell AS raw_value, count(*) AS row_count FROM landed_cells GROUP BY ALL)
SELECT counted.*, list_filter(codes, lambda code: lower(code) = lower(trim(raw_value, ' ')))[1] AS likely_value
FROM counted
JOIN lists USING (column_name)
WHERE raw_value IS NULL OR NOT list_contains(codes, raw_value)
