SELECT u.file_id, u.file_name, 'raw_' || u.feed AS table_name,
       CASE errors WHEN 0 THEN 'LOADED' WHEN records THEN 'LOAD_FAILED' ELSE 'PARTIALLY_LOADED' END AS status,
       records AS row_parsed, records - errors AS row_count, errors AS error_count, first_error_line,
       error_message AS first_error_message
FROM records_per_upload u
LEFT JOIN reject_inspection r ON r.file_id = u.file_id AND r.line_number = u.first_error_line
