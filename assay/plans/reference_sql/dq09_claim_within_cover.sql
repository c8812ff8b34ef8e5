SELECT 'DQ09' AS rule_id, 'Claim amount does not exceed sum assured' AS rule_name, 'Accuracy' AS dimension,
       'Critical' AS severity, 'dw.claims' AS table_name,
       count(*) AS records_checked,
       CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE c.claim_amount > p.cover) END AS records_failed
FROM claims c
LEFT JOIN (SELECT policy_id, min(sum_assured) AS cover FROM policies GROUP BY policy_id) p ON p.policy_id = c.policy_id
