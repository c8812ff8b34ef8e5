SELECT 'DQ04' AS rule_id, 'Policy start date is not in the future' AS rule_name, 'Validity' AS dimension, 'High' AS severity, 'dw.policies' AS table_name,
       count(*) AS records_checked,
       CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE start_date > DATE '2026-07-01') END AS records_failed
FROM policies
