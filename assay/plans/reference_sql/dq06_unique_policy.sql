SELECT 'DQ06' AS rule_id, 'Policy ID is unique' AS rule_name, 'Uniqueness' AS dimension, 'Critical' AS severity,
       'dw.policies' AS table_name,
       (SELECT count(*) FROM policies) AS records_checked,
       (SELECT coalesce(sum(n - 1), 0) FROM (SELECT count(*) AS n FROM policies GROUP BY policy_id)) AS records_failed
