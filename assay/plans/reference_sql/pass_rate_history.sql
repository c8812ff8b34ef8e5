WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY rule_id, run_id
                               ORDER BY checked_at DESC, records_failed IS NULL DESC, records_failed DESC,
                                        records_checked DESC) AS rn
  FROM check_log
), runs AS (
  SELECT rule_id, run_id, checked_at, CASE WHEN (records_checked) <> 0 THEN CAST(sign((records_checked - records_failed)) * sign(records_checked) * ((20000 * abs((records_checked - records_failed)) + abs(records_checked)) // (2 * abs(records_checked))) / 100 AS DECIMAL(5,2)) END AS pass_rate_pct FROM ranked WHERE rn = 1
), lagged AS (
  SELECT *, lag(pass_rate_pct) OVER (PARTITION BY rule_id ORDER BY run_id) AS previous_pass_rate_pct FROM runs
)
SELECT rule_id, run_id, checked_at, pass_rate_pct, previous_pass_rate_pct,
       CAST(pass_rate_pct - previous_pass_rate_pct AS DECIMAL(6,2)) AS change_pct
FROM lagged
