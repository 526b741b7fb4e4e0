SELECT operator_id, operator_name, capacity, months_in_breach, total_excess_children,
       value AS est_excess_claim_value, coalesce(findings, 0) AS capacity_findings,
       CASE WHEN findings >= 2 THEN 'STRONG' WHEN findings = 1 THEN 'GOOD' ELSE 'NONE' END AS evidence
FROM register_breachers
LEFT JOIN capacity_findings_per_operator USING (operator_id)
WHERE months_in_breach >= 3
