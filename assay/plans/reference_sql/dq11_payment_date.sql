SELECT 'DQ11' AS rule_id, 'Payment date is populated' AS rule_name, 'Completeness' AS dimension, 'Medium' AS severity, 'dw.premiums' AS table_name,
       count(*) AS records_checked,
       CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE payment_date IS NULL) END AS records_failed
FROM premiums
