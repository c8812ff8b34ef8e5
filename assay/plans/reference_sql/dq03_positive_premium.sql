SELECT 'DQ03' AS rule_id, 'Monthly premium is positive' AS rule_name, 'Validity' AS dimension, 'Critical' AS severity, 'dw.policies' AS table_name,
       count(*) AS records_checked,
       CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE monthly_premium IS NULL OR monthly_premium <= 0) END AS records_failed
FROM policies
