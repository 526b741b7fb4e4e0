-- Every business value of the five landing tables.
SELECT 'raw_operators' AS table_name, column_name, cell
FROM raw_operators UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS('^[a-z]')))
UNION ALL SELECT 'raw_facilities', column_name, cell
FROM raw_facilities UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS('^[a-z]')))
UNION ALL SELECT 'raw_enrollment', column_name, cell
FROM raw_enrollment UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS('^[a-z]')))
UNION ALL SELECT 'raw_subsidy_claims', column_name, cell
FROM raw_subsidy_claims UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS('^[a-z]')))
UNION ALL SELECT 'raw_inspections', column_name, cell
FROM raw_inspections UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS('^[a-z]')))
