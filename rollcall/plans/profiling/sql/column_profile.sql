WITH declared AS (SELECT 'raw_' || feed AS table_name, unnest(column_names) AS column_name FROM feed_columns)
SELECT d.table_name, d.column_name, count(c.column_name) AS total_rows, count(cell) AS present,
       total_rows - present AS missing, count(DISTINCT cell) AS distinct_values,
       count(*) FILTER (cell <> trim(cell, ' ')) AS padded, min(cell) AS min_value, max(cell) AS max_value,
       max(length(cell))::INTEGER AS max_length
FROM declared d
LEFT JOIN landed_cells c ON c.table_name = d.table_name AND c.column_name = d.column_name
GROUP BY d.table_name, d.column_name
