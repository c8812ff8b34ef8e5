SELECT 'DQ07' AS rule_id, 'Policy customer exists (referential integrity)' AS rule_name, 'Consistency' AS dimension,
       'Critical' AS severity, 'dw.policies' AS table_name,
       count(*) AS records_checked,
       CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE c.customer_id IS NULL) END AS records_failed
FROM policies p LEFT JOIN customers c ON c.customer_id = p.customer_id
