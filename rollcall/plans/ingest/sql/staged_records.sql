-- Every record of every upload, with its line, its raw text and its fields.
WITH bodies AS (
    SELECT file_id, regexp_replace(content || chr(10), '^[^\n]*\n', '') AS body,
           feed IN ('subsidy_claims', 'enrollment') AS one_line
    FROM stage_files
),
lists AS (
    SELECT file_id,
           if(one_line, regexp_extract_all(body, '[^\n]*\n'), regexp_extract_all(body, '([^"\n]|"[^"]*")*\n')) AS texts
    FROM bodies
),
pieces AS (SELECT file_id, unnest(texts) AS piece, generate_subscripts(texts, 1) AS nth FROM lists),
numbered AS (
    SELECT file_id, regexp_replace(piece, '\r?\n$', '') AS record,
           2 + coalesce(sum(len(string_split(piece, chr(10))) - 1) OVER (
               PARTITION BY file_id ORDER BY nth ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
           ), 0)::BIGINT AS line_number
    FROM pieces
),
unquoted AS (
    SELECT *, regexp_extract_all(record || ',', '("(?:[^"]|"")*"|[^,]*),', 1) AS raw_fields,
           [if(f LIKE '"%"', replace(f[2:-2], '""', '"'), f) FOR f IN raw_fields] AS texts
    FROM numbered
    WHERE record <> ''
)
SELECT u.* EXCLUDE (content), line_number, record, raw_fields, len(texts) = width AS sound,
       [if(f IN ('', 'NULL', 'null', 'N/A', '\N'), NULL, f) FOR f IN texts] AS fields
FROM unquoted
JOIN staged_uploads u USING (file_id)
