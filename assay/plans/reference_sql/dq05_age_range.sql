SELECT 'DQ05' AS rule_id, 'Customer age is within 18-90' AS rule_name, 'Validity' AS dimension, 'High' AS severity, 'dw.customers' AS table_name,
       count(*) AS records_checked,
       CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE date_of_birth IS NULL OR (2026 - year(date_of_birth)) NOT BETWEEN 18 AND 90) END AS records_failed
FROM customers
