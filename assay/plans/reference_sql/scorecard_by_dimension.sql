WITH latest AS (SELECT * FROM check_log WHERE run_id = (SELECT max(run_id) FROM check_log)),
g AS (
  SELECT dimension, count(*) AS rules, count(*) FILTER (WHERE coalesce(records_failed <> 0, true)) AS failing_rules,
         coalesce(sum(records_checked), 0) AS records_checked, coalesce(sum(records_failed), 0) AS records_failed
  FROM latest GROUP BY dimension
)
SELECT dimension, rules, failing_rules, records_checked, records_failed, CASE WHEN (records_checked) <> 0 THEN CAST(sign((records_checked - records_failed)) * sign(records_checked) * ((20000 * abs((records_checked - records_failed)) + abs(records_checked)) // (2 * abs(records_checked))) / 100 AS DECIMAL(5,2)) END AS pass_rate_pct FROM g
