SELECT r.file_id, r.line_number, r.file_name, r.fields[1] AS claim_id, r.latest_file_id,
       CASE WHEN r.file_id = r.latest_file_id THEN 'open'
            WHEN bool_or(later.sound) THEN 'fixed'
            WHEN count(later.sound) > 0 THEN 'still_broken'
            ELSE 'dropped' END AS resolution
FROM staged_records r
LEFT JOIN staged_records later ON later.file_id = r.latest_file_id AND later.fields[1] = r.fields[1]
WHERE r.feed = 'subsidy_claims' AND NOT r.sound
GROUP BY r.file_id, r.line_number, r.file_name, r.fields[1], r.latest_file_id
