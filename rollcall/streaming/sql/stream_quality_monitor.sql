SELECT e._loaded_at::DATE AS load_date, count(*) AS rows_landed,
       count(*) FILTER (enrolled <= 0 OR enrolled < subsidized) AS impossible_rows,
       count(*) FILTER (f.facility_id IS NULL) AS orphan_rows,
       count(*) FILTER (month_start IS NULL) AS invalid_month_rows,
       count(*) FILTER (month_start + INTERVAL 2 MONTH <= e._loaded_at) AS late_rows
FROM read_enrollment e
LEFT JOIN raw_facilities f ON f.facility_id = e.facility_id
GROUP BY load_date
