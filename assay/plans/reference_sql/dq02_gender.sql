SELECT 'DQ02' AS rule_id, 'Customer gender is populated' AS rule_name, 'Completeness' AS dimension, 'Medium' AS severity, 'dw.customers' AS table_name,
       count(*) AS records_checked,
       CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE gender IS NULL) END AS records_failed
FROM customers
