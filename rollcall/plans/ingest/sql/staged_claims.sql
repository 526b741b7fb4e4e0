-- The sound records of all claims uploads.
SELECT file_name AS source_file, file_id, latest_file_id, revision, last_modified, line_number,
       fields[1] AS claim_id, fields[2] AS facility_id, fields[3] AS claim_month, fields[4] AS claimed_children,
       fields[5] AS claim_amount, fields[6] AS submitted_date, fields[7] AS claim_status
FROM staged_records
WHERE feed = 'subsidy_claims' AND sound
