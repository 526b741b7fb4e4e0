WITH marked AS (
    SELECT 'raw_subsidy_claims' AS table_name, _source_file AS source_file, facility_id, month_start,
           (claimed_children IS NOT NULL AND children IS NULL) OR (claim_amount IS NOT NULL AND amount IS NULL)
               AS unreadable
    FROM read_claims
    UNION ALL
    SELECT 'raw_enrollment', _source_file, facility_id, month_start,
           (enrolled_count IS NOT NULL AND enrolled IS NULL) OR (subsidized_count IS NOT NULL AND subsidized IS NULL)
    FROM read_enrollment
)
SELECT table_name, source_file, count(*) AS row_count, count(*) FILTER (f.facility_id IS NULL) AS orphan_rows,
       count(*) FILTER (month_start IS NULL) AS invalid_month_rows, count(*) FILTER (unreadable) AS unreadable_rows,
       count(*) FILTER (f.facility_id IS NULL OR month_start IS NULL OR unreadable) AS faulty_rows,
       round((100 * faulty_rows / row_count)::DECIMAL(38, 10), 2)::DECIMAL(5, 2) AS faulty_pct
FROM marked m
LEFT JOIN raw_facilities f ON f.facility_id = m.facility_id
GROUP BY table_name, source_file
