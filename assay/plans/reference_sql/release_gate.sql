WITH latest AS (SELECT * FROM check_log WHERE run_id = (SELECT max(run_id) FROM check_log)),
blocked AS (SELECT count(*) FILTER (WHERE severity = 'Critical' AND coalesce(records_failed <> 0, true)) > 0 AS b FROM latest)
SELECT severity,
       count(*) FILTER (WHERE coalesce(records_failed <> 0, true)) AS failing_rules,
       coalesce(sum(records_failed), 0) AS records_failed,
       CASE WHEN severity = 'Critical' THEN 'block' WHEN severity = 'High' THEN 'fix_in_cycle' ELSE 'monitor' END AS action,
       (SELECT b FROM blocked) AS release_blocked
FROM latest
GROUP BY severity
