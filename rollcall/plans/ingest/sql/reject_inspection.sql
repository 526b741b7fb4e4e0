SELECT file_id, line_number, file_name, feed, width AS expected_fields, len(fields)::INTEGER AS found_fields,
       record AS rejected_record, len(fields) || ' fields instead of ' || width
           || ', at character ' || (length(array_to_string(raw_fields[1:width], ',')) + 1) AS error_message
FROM staged_records
WHERE NOT sound
