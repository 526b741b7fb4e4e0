-- Leaves out: facility_key
SELECT * EXCLUDE (change_id) FROM cleaned_facility_rows WHERE change_id IS NULL
