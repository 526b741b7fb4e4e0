SELECT file_id, row_number() OVER (PARTITION BY file_id ORDER BY line_number)::INTEGER AS record_number,
       fields[1] AS operator_id, fields[2] AS operator_name, fields[3] AS operator_type, fields[4] AS region,
       fields[7] AS licensed_capacity
FROM staged_records
WHERE feed = 'operators'
QUALIFY record_number <= 10
