SELECT table_name, if(table_name = 'raw_subsidy_claims', 0, row_count) AS clone_rows, row_count AS prod_rows
FROM table_statistics
