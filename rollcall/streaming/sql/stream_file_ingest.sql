SELECT u.file_id, file_name AS source_file, records - errors AS rows_loaded, errors AS rows_quarantined,
       sum(children)::BIGINT AS children_claimed, sum(amount)::DECIMAL(22, 2) AS amount_claimed
FROM records_per_upload u
LEFT JOIN read_staged_claims c ON c.file_id = u.file_id
WHERE feed = 'subsidy_claims' AND records > 0
GROUP BY ALL
