SELECT inspection_id, operator_id, operator_name, if(capacity IS NULL, 'BLOCKED', 'CONFIRMED') AS standing,
       inspection_date, result, finding_summary, follow_up_required,
       coalesce(lower(trim(finding_summary, ' ')) = 'capacity exceeded', false) AS corroborates
FROM raw_inspections
JOIN read_operators USING (operator_id)
WHERE capacity IS NULL OR operator_id IN (SELECT operator_id FROM register_breachers WHERE months_in_breach >= 3)
