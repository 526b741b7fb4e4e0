SELECT _source_file AS source_file, count(*) AS total_operators, count(capacity_text) AS capacity_present,
       count(*) FILTER (capacity_text IS NULL) AS capacity_missing,
       count(*) FILTER (capacity_text IS NOT NULL AND capacity IS NULL) AS capacity_unreadable,
       count(*) FILTER (capacity <= 0) AS capacity_not_positive
FROM raw_operators
JOIN read_operators USING (operator_id)
GROUP BY ROLLUP (_source_file)
HAVING count(*) > 0
