WITH once AS (
    SELECT count(*) AS records, count(DISTINCT claim_id) AS distinct_claims, sum(amount) AS amount,
           (SELECT count(DISTINCT file_name) FROM stage_files WHERE feed = 'subsidy_claims') AS files
    FROM read_staged_claims
    WHERE file_id = latest_file_id
),
steps AS (
    SELECT *, unnest(['first', 'repeat', 'forced', 'truncate_and_force']) AS load_step, unnest([1, 1, 2, 1]) AS copies
    FROM once
)
SELECT load_step, if(load_step = 'repeat', 0, files) AS files_processed, copies * records AS table_rows,
       distinct_claims, (copies * amount)::DECIMAL(22, 2) AS total_amount
FROM steps
