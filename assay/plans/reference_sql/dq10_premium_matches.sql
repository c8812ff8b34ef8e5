SELECT 'DQ10' AS rule_id, 'Paid premium matches policy premium' AS rule_name, 'Accuracy' AS dimension,
       'Medium' AS severity, 'dw.premiums' AS table_name,
       count(*) AS records_checked,
       CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE r.status = 'Paid' AND abs(r.amount - p.expected) > 0.01) END AS records_failed
FROM premiums r
LEFT JOIN (SELECT policy_id, min(monthly_premium) AS expected FROM policies GROUP BY policy_id) p
  ON p.policy_id = r.policy_id
