SELECT 'DQ08' AS rule_id, 'Province is a valid SA province' AS rule_name, 'Consistency' AS dimension, 'Medium' AS severity, 'dw.customers' AS table_name,
       count(*) AS records_checked,
       CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE province IS NOT NULL AND province NOT IN ('Gauteng', 'Western Cape', 'KwaZulu-Natal', 'Eastern Cape', 'Free State', 'Limpopo', 'Mpumalanga', 'North West', 'Northern Cape')) END AS records_failed
FROM customers
