SELECT file_id, source_file, 'loaded' AS outcome, claim_id, facility_id, claim_month, claimed_children, claim_amount,
       submitted_date, claim_status
FROM staged_claims
UNION ALL BY NAME
SELECT file_id, file_name AS source_file, 'quarantined' AS outcome, line_number, rejected_record, error_message
FROM reject_inspection
WHERE feed = 'subsidy_claims'
