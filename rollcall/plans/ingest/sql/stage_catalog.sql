-- Leaves out: stored_bytes
SELECT file_name, file_id, feed, last_modified, count(*) OVER (PARTITION BY file_name) AS uploads,
       strlen(content) AS text_bytes, content = '' AS is_empty, suffix(file_name, '.gz') AS is_compressed
FROM stage_files
QUALIFY row_number() OVER (PARTITION BY file_name ORDER BY last_modified DESC, file_id DESC) = 1
