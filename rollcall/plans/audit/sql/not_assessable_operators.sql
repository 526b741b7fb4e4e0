SELECT o.operator_id, o.operator_name, o.license_status, if(o.capacity_text IS NULL, 'missing', 'unreadable') AS reason,
       count(c.claim_id) AS claim_rows, sum(c.children)::BIGINT AS children_claimed,
       sum(c.amount)::DECIMAL(22, 2) AS amount_claimed, coalesce(i.findings, 0) AS capacity_findings
FROM read_operators o
LEFT JOIN operator_claims c ON c.operator_id = o.operator_id
LEFT JOIN capacity_findings_per_operator i ON i.operator_id = o.operator_id
WHERE o.capacity IS NULL
GROUP BY ALL
