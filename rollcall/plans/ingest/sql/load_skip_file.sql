WITH judged AS (
    SELECT *, unnest(['SKIP_FILE', 'SKIP_FILE_5', 'SKIP_FILE_10%']) AS policy,
           unnest([errors > 0, errors >= 5, 10 * errors > records]) AS skipped
    FROM records_per_upload
    WHERE feed = 'subsidy_claims'
)
SELECT policy, file_id, file_name, records AS rows_parsed, errors AS error_count, skipped,
       if(skipped, 0, records - errors) AS rows_loaded
FROM judged
