WITH latest AS (SELECT * FROM check_log WHERE run_id = (SELECT max(run_id) FROM check_log))
SELECT rule_id, rule_name, dimension, severity, records_checked, records_failed,
       CASE WHEN (records_checked) <> 0 THEN CAST(sign((records_checked - records_failed)) * sign(records_checked) * ((20000 * abs((records_checked - records_failed)) + abs(records_checked)) // (2 * abs(records_checked))) / 100 AS DECIMAL(5,2)) END AS pass_rate_pct,
       CASE WHEN records_failed = 0 THEN 'PASS' ELSE 'FAIL' END AS result
FROM latest
ORDER BY CASE WHEN severity = 'Critical' THEN 1 WHEN severity = 'High' THEN 2 ELSE 3 END,
         records_failed DESC NULLS LAST, rule_id
