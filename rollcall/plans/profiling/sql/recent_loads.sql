SELECT table_name, _source_file AS source_file, count(*) AS row_count, max(_loaded_at) AS last_load_time
FROM landed_lineage
WHERE _loaded_at >= (SELECT max(_loaded_at) FROM landed_lineage) - INTERVAL 3 HOUR
GROUP BY ALL
