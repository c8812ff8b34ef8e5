SELECT 'DQ01' AS rule_id, 'Sum assured is populated' AS rule_name, 'Completeness' AS dimension, 'High' AS severity, 'dw.policies' AS table_name,
       count(*) AS records_checked,
       CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE sum_assured IS NULL) END AS records_failed
FROM policies
