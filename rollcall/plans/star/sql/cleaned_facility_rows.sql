-- Registered facilities, which have no change_id, and changes to facilities, all cleaned.
WITH sources AS (
    SELECT NULL AS change_id, facility_id, operator_id, facility_name, city, room_count FROM raw_facilities
    UNION ALL SELECT change_id, facility_id, operator_id, facility_name, city, room_count FROM facility_changes
)
SELECT change_id, facility_id, operator_id, trim(facility_name, ' ') AS facility_name,
       array_to_string([upper(word[1]) || word[2:] FOR word IN regexp_extract_all(
           lower(trim(city, ' ')), '(?s)([^[:space:][:punct:]]|'')+|.')], '') AS city,
       CASE WHEN regexp_full_match(room_count, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
            THEN try_cast(round(try_cast(room_count AS DECIMAL(38, 20))) AS INTEGER) END AS room_count
FROM sources
