SELECT feed, file_id, file_name AS source_file, fields[1] AS field_1, fields[2] AS field_2, fields[3] AS field_3,
       fields[4] AS field_4, fields[5] AS field_5, fields[6] AS field_6, fields[7] AS field_7, fields[8] AS field_8,
       fields[9] AS field_9
FROM staged_records
WHERE file_id IN (SELECT arg_min(file_id, (last_modified, file_id)) FROM stage_files GROUP BY feed, file_name, content)
QUALIFY bool_and(sound) OVER (PARTITION BY file_id)
