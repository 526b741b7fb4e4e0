WITH files AS (
    SELECT u.feed, u.file_id, u.file_name, u.last_modified, count(line_number) AS records,
           count(line_number) FILTER (NOT sound OR fields[1] IS NULL) AS errors, errors * 10 > records AS refused
    FROM staged_uploads u
    LEFT JOIN staged_records r ON r.file_id = u.file_id
    GROUP BY u.feed, u.file_id, u.file_name, u.last_modified
),
judged AS (
    SELECT *, NOT refused AND row_number() OVER (
               PARTITION BY feed, file_name, refused ORDER BY last_modified DESC, file_id DESC) = 1 AS counts
    FROM files
)
SELECT 'raw_' || feed AS table_name,
       CASE WHEN refused THEN 'LOAD_FAILED' WHEN NOT counts THEN 'SUPERSEDED'
            WHEN errors > 0 THEN 'PARTIALLY_LOADED' ELSE 'LOADED' END AS status,
       count(*) AS files, sum(records)::BIGINT AS rows_parsed,
       sum(if(counts, records - errors, 0))::BIGINT AS rows_loaded,
       sum(if(counts, errors, 0))::BIGINT AS rows_quarantined, sum(if(refused, records, 0))::BIGINT AS rows_refused
FROM judged
GROUP BY ALL
