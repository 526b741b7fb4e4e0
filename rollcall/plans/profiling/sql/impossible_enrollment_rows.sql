SELECT enrollment_id, issue, facility_id, enrollment_month, enrolled AS enrolled_count,
       subsidized AS subsidized_count, _source_file AS source_file
FROM (
    SELECT *, 'negative_enrolled' AS issue FROM read_enrollment WHERE enrolled < 0
    UNION ALL SELECT *, 'zero_enrolled' FROM read_enrollment WHERE enrolled = 0
    UNION ALL SELECT *, 'subsidized_over_enrolled' FROM read_enrollment WHERE subsidized > enrolled
)
