WITH taken AS (
    SELECT file_id, line_number, record, width,
           CASE WHEN feed = 'operators' THEN 3 WHEN contains(file_name, '_sheet') THEN 1 ELSE 2 END AS statement_number,
           if(statement_number = 1, regexp_extract_all(record || ';', '("(?:[^"]|"")*"|[^;]*);', 1), raw_fields) AS raw
    FROM staged_records
    WHERE feed IN ('subsidy_claims', 'operators')
),
parsed AS (
    SELECT *, len(raw) = width AS sound,
           [if(f LIKE '"%"', replace(f[2:-2], '""', '"'), f) FOR f IN raw] AS texts
    FROM taken
),
kept AS (
    SELECT *, [if(f IN ('', 'NULL', 'null', 'N/A', '\N') OR NOT sound, NULL, f)
               FOR f IN if(statement_number = 3, texts[1:4] || texts[7:7], texts)] AS fields
    FROM parsed
)
SELECT file_id, statement_number, if(statement_number = 3, 'operator_capacity', 'claims_2026') AS table_name,
       if(sound, 'loaded', 'rejected') AS outcome,
       fields[1] AS field_1, fields[2] AS field_2, fields[3] AS field_3, fields[4] AS field_4,
       fields[5] AS field_5, fields[6] AS field_6, fields[7] AS field_7,
       if(sound, NULL, line_number) AS line_number,
       if(sound, NULL, length(array_to_string(raw[1:width], ',')) + 1)::INTEGER AS error_character
FROM kept
UNION ALL BY NAME
SELECT file_id, 'unmatched' AS outcome FROM staged_uploads WHERE feed NOT IN ('subsidy_claims', 'operators')
