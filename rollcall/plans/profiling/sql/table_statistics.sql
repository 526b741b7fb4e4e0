-- Leaves out: bytes, kb
SELECT 'raw_' || feed AS table_name, count(_source_file) AS row_count, count(DISTINCT _source_file) AS source_files
FROM feed_columns
LEFT JOIN landed_lineage ON table_name = 'raw_' || feed
GROUP BY feed
