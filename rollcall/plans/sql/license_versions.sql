-- Each operator's longest runs of days with equal terms in force.
WITH days AS (
    SELECT operator_id, DATE '2025-01-01' AS valid_from FROM raw_operators
    UNION
    SELECT operator_id, effective_date FROM license_changes WHERE effective_date > DATE '2025-01-01'
),
terms AS (
    SELECT d.operator_id, d.valid_from,
           if(c.change_id IS NULL, o.capacity, c.licensed_capacity) AS capacity,
           if(c.change_id IS NULL, o.license_status, c.license_status) AS status
    FROM days d
    JOIN read_operators o ON o.operator_id = d.operator_id
    LEFT JOIN license_changes c ON c.operator_id = d.operator_id AND c.effective_date <= d.valid_from
    QUALIFY row_number() OVER (
        PARTITION BY d.operator_id, d.valid_from ORDER BY c.effective_date DESC, c.change_id DESC
    ) = 1
),
starts AS (
    SELECT *
    FROM terms
    WINDOW timeline AS (PARTITION BY operator_id ORDER BY valid_from)
    QUALIFY row_number() OVER timeline = 1
         OR capacity IS DISTINCT FROM lag(capacity) OVER timeline
         OR status IS DISTINCT FROM lag(status) OVER timeline
)
SELECT *,
       coalesce(lead(valid_from) OVER (PARTITION BY operator_id ORDER BY valid_from) - 1, DATE '9999-12-31') AS valid_to
FROM starts
