WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY rule_id
                               ORDER BY run_id DESC, checked_at DESC, records_failed IS NULL DESC,
                                        records_failed DESC, records_checked DESC) AS rn
  FROM check_log
)
SELECT rule_id, run_id, checked_at, records_checked, records_failed,
       CASE WHEN (records_checked) <> 0 THEN CAST(sign((records_checked - records_failed)) * sign(records_checked) * ((20000 * abs((records_checked - records_failed)) + abs(records_checked)) // (2 * abs(records_checked))) / 100 AS DECIMAL(5,2)) END AS pass_rate_pct,
       CASE WHEN records_failed = 0 THEN 'PASS' ELSE 'FAIL' END AS result,
       run_id < (SELECT max(run_id) FROM check_log) AS stale
FROM ranked WHERE rn = 1
