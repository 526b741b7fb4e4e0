WITH RECURSIVE marks AS (
    SELECT operator_id, [upper(trim(contact_email, ' '))] AS mark
    FROM raw_operators
    WHERE trim(contact_email, ' ') <> ''
    UNION
    SELECT operator_id, [upper(trim(street_address, ' ')), upper(trim(postal_code, ' '))]
    FROM raw_facilities SEMI JOIN raw_operators USING (operator_id)
    WHERE trim(street_address, ' ') <> '' AND trim(postal_code, ' ') <> ''
),
links AS (
    SELECT a.operator_id, b.operator_id AS other
    FROM marks a
    JOIN marks b ON a.mark = b.mark AND a.operator_id <> b.operator_id
),
reach AS (
    SELECT operator_id, operator_id AS reached FROM raw_operators
    UNION
    SELECT r.operator_id, l.other FROM reach r JOIN links l ON l.operator_id = r.reached
)
SELECT operator_id, group_id, count(*) OVER (PARTITION BY group_id) AS group_size,
       (sum(capacity) OVER (PARTITION BY group_id))::BIGINT AS group_capacity
FROM (SELECT operator_id, min(reached) AS group_id FROM reach GROUP BY operator_id)
JOIN read_operators USING (operator_id)
