SELECT count(*) AS total, count(operator_id) AS has_operator, count(facility_id) AS has_facility,
       count(date_key) AS has_date,
       (SELECT count(*) FROM operator_claims WHERE month_start < DATE '2025-01-01') AS outside_history,
       count(*) FILTER (is_duplicate_grain) AS duplicate_grain_rows
FROM fact_claims_build
