WITH headers AS (
    SELECT file_id, file_name, column_names,
           string_split(regexp_replace(content, '(?s)\r?\n.*', ''), ',') AS pieces
    FROM stage_files
    JOIN feed_columns USING (feed)
    WHERE content <> ''
),
positions AS (
    SELECT *, unnest(generate_series(1, greatest(len(pieces), len(column_names))))::INTEGER AS field_number
    FROM headers
)
SELECT file_id, field_number, file_name, column_names[field_number] AS expected_name,
       pieces[field_number] AS found_name,
       CASE WHEN found_name IS NULL THEN 'missing'
            WHEN expected_name IS NULL THEN 'extra'
            WHEN list_contains(column_names, lower(trim(found_name, ' '))) THEN 'moved'
            ELSE 'renamed' END AS drift
FROM positions
WHERE lower(trim(found_name, ' ')) IS DISTINCT FROM expected_name
