SELECT * EXCLUDE (latest_file_id, last_modified, line_number) REPLACE (revision::INTEGER AS revision)
FROM staged_claims
WHERE file_id = latest_file_id
