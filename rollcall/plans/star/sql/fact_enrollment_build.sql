SELECT enrollment_id, (year(month_start) * 100 + month(month_start))::INTEGER AS date_key, f.facility_id,
       if(e.age_band IN ('Infant', 'Toddler', 'Preschool', 'Kindergarten', 'School-Age'), e.age_band, NULL) AS age_band,
       v.operator_id, v.valid_from, o.region, enrolled AS enrolled_count, subsidized AS subsidized_count,
       coalesce(enrolled <= 0 OR enrolled < subsidized, false) AS is_impossible,
       count(*) OVER (PARTITION BY e.facility_id, enrollment_month, e.age_band) > 1 AS is_duplicate_grain
FROM read_enrollment e
LEFT JOIN raw_facilities f ON f.facility_id = e.facility_id
LEFT JOIN license_versions v ON v.operator_id = f.operator_id AND month_start BETWEEN v.valid_from AND v.valid_to
LEFT JOIN read_operators o ON o.operator_id = v.operator_id
