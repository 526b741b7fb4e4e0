SELECT feed, last_modified::DATE AS load_date, count(*) AS files, sum(records)::BIGINT AS rows_parsed,
       sum(errors)::BIGINT AS error_count, if(error_count > 0, 'LOAD_FAILED', 'LOADED') AS status,
       if(error_count > 0, 0, rows_parsed) AS rows_loaded,
       first(file_id ORDER BY last_modified, file_id) FILTER (errors > 0) AS first_error_file_id,
       first(first_error_line ORDER BY last_modified, file_id) FILTER (errors > 0) AS first_error_line
FROM records_per_upload
GROUP BY feed, load_date
