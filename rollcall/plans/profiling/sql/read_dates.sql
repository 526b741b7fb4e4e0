-- Every date text of the landing tables that is a real day, with that day and its form.
WITH texts AS (
    SELECT DISTINCT cell AS raw_value, trim(cell, ' ') AS trimmed
    FROM landed_cells
    WHERE column_name LIKE '%_date' OR column_name = 'record_created'
),
forms(date_form) AS (VALUES ('YYYY-MM-DD'), ('MM/DD/YYYY'), ('YYYY/MM/DD'), ('DD-MM-YYYY')),
parsed AS (
    SELECT raw_value, date_form,
           CASE date_form WHEN 'YYYY-MM-DD' THEN try_strptime(trimmed, '%Y-%m-%d')
                          WHEN 'MM/DD/YYYY' THEN try_strptime(trimmed, '%m/%d/%Y')
                          WHEN 'YYYY/MM/DD' THEN try_strptime(trimmed, '%Y/%m/%d')
                          ELSE try_strptime(trimmed, '%d-%m-%Y') END::DATE AS parsed_date
    FROM texts
    JOIN forms ON regexp_replace(trimmed, '[0-9]', '0', 'g') = regexp_replace(date_form, '[YMD]', '0', 'g')
)
SELECT * FROM parsed WHERE parsed_date >= DATE '0001-01-01'
