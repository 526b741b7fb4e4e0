WITH RECURSIVE offers AS (
    SELECT file_id, last_modified, dense_rank() OVER (ORDER BY feed, file_name, content) AS family,
           row_number() OVER (PARTITION BY feed, file_name, content ORDER BY last_modified, file_id) AS nth
    FROM stage_files
),
walk AS (
    SELECT family, nth, file_id, file_id AS loaded_as, last_modified AS loaded_on FROM offers WHERE nth = 1
    UNION ALL
    SELECT o.family, o.nth, o.file_id,
           if(o.last_modified <= w.loaded_on + INTERVAL 64 DAY, w.loaded_as, o.file_id),
           if(o.last_modified <= w.loaded_on + INTERVAL 64 DAY, w.loaded_on, o.last_modified)
    FROM walk w
    JOIN offers o ON o.family = w.family AND o.nth = w.nth + 1
)
SELECT file_id, file_name, if(loaded_as = file_id, 'loaded', 'skipped') AS action,
       nullif(loaded_as, file_id) AS duplicate_of, if(loaded_as = file_id, records - errors, 0) AS rows_loaded
FROM walk
JOIN records_per_upload USING (file_id)
