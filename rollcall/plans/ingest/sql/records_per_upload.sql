SELECT u.file_id, u.file_name, u.feed, u.last_modified, count(line_number) AS records,
       count(*) FILTER (NOT sound) AS errors, min(line_number) FILTER (NOT sound) AS first_error_line
FROM staged_uploads u
LEFT JOIN staged_records r ON r.file_id = u.file_id
GROUP BY u.file_id, u.file_name, u.feed, u.last_modified
