-- The uploads of the five feeds, each with the last upload of its name.
SELECT s.*, len(column_names)::INTEGER AS width, count(*) OVER same_name AS revision,
       arg_max(file_id, (last_modified, file_id)) OVER same_name AS latest_file_id
FROM stage_files s
JOIN feed_columns USING (feed)
WINDOW same_name AS (PARTITION BY feed, file_name)
