SELECT operator_id, count(*) AS findings
FROM raw_inspections
WHERE lower(trim(finding_summary, ' ')) = 'capacity exceeded'
GROUP BY operator_id
