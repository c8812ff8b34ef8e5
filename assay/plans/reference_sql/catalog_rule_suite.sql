SELECT * FROM (SELECT 'DQ01' AS rule_id, 'Sum assured is populated' AS rule_name, 'Completeness' AS dimension, 'High' AS severity, 'dw.policies' AS table_name,
       count(*) AS records_checked,
       CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE sum_assured IS NULL) END AS records_failed
FROM policies)
UNION ALL
SELECT * FROM (SELECT 'DQ02' AS rule_id, 'Customer gender is populated' AS rule_name, 'Completeness' AS dimension, 'Medium' AS severity, 'dw.customers' AS table_name,
       count(*) AS records_checked,
       CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE gender IS NULL) END AS records_failed
FROM customers)
UNION ALL
SELECT * FROM (SELECT 'DQ03' AS rule_id, 'Monthly premium is positive' AS rule_name, 'Validity' AS dimension, 'Critical' AS severity, 'dw.policies' AS table_name,
       count(*) AS records_checked,
       CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE monthly_premium IS NULL OR monthly_premium <= 0) END AS records_failed
FROM policies)
UNION ALL
SELECT * FROM (SELECT 'DQ04' AS rule_id, 'Policy start date is not in the future' AS rule_name, 'Validity' AS dimension, 'High' AS severity, 'dw.policies' AS table_name,
       count(*) AS records_checked,
       CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE start_date > DATE '2026-07-01') END AS records_failed
FROM policies)
UNION ALL
SELECT * FROM (SELECT 'DQ05' AS rule_id, 'Customer age is within 18-90' AS rule_name, 'Validity' AS dimension, 'High' AS severity, 'dw.customers' AS table_name,
       count(*) AS records_checked,
       CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE date_of_birth IS NULL OR (2026 - year(date_of_birth)) NOT BETWEEN 18 AND 90) END AS records_failed
FROM customers)
UNION ALL
SELECT * FROM (SELECT 'DQ06' AS rule_id, 'Policy ID is unique' AS rule_name, 'Uniqueness' AS dimension, 'Critical' AS severity,
       'dw.policies' AS table_name,
       (SELECT count(*) FROM policies) AS records_checked,
       (SELECT coalesce(sum(n - 1), 0) FROM (SELECT count(*) AS n FROM policies GROUP BY policy_id)) AS records_failed)
UNION ALL
SELECT * FROM (SELECT 'DQ07' AS rule_id, 'Policy customer exists (referential integrity)' AS rule_name, 'Consistency' AS dimension,
       'Critical' AS severity, 'dw.policies' AS table_name,
       count(*) AS records_checked,
       CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE c.customer_id IS NULL) END AS records_failed
FROM policies p LEFT JOIN customers c ON c.customer_id = p.customer_id)
UNION ALL
SELECT * FROM (SELECT 'DQ08' AS rule_id, 'Province is a valid SA province' AS rule_name, 'Consistency' AS dimension, 'Medium' AS severity, 'dw.customers' AS table_name,
       count(*) AS records_checked,
       CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE province IS NOT NULL AND province NOT IN ('Gauteng', 'Western Cape', 'KwaZulu-Natal', 'Eastern Cape', 'Free State', 'Limpopo', 'Mpumalanga', 'North West', 'Northern Cape')) END AS records_failed
FROM customers)
UNION ALL
SELECT * FROM (SELECT 'DQ09' AS rule_id, 'Claim amount does not exceed sum assured' AS rule_name, 'Accuracy' AS dimension,
       'Critical' AS severity, 'dw.claims' AS table_name,
       count(*) AS records_checked,
       CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE c.claim_amount > p.cover) END AS records_failed
FROM claims c
LEFT JOIN (SELECT policy_id, min(sum_assured) AS cover FROM policies GROUP BY policy_id) p ON p.policy_id = c.policy_id)
UNION ALL
SELECT * FROM (SELECT 'DQ10' AS rule_id, 'Paid premium matches policy premium' AS rule_name, 'Accuracy' AS dimension,
       'Medium' AS severity, 'dw.premiums' AS table_name,
       count(*) AS records_checked,
       CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE r.status = 'Paid' AND abs(r.amount - p.expected) > 0.01) END AS records_failed
FROM premiums r
LEFT JOIN (SELECT policy_id, min(monthly_premium) AS expected FROM policies GROUP BY policy_id) p
  ON p.policy_id = r.policy_id)
UNION ALL
SELECT * FROM (SELECT 'DQ11' AS rule_id, 'Payment date is populated' AS rule_name, 'Completeness' AS dimension, 'Medium' AS severity, 'dw.premiums' AS table_name,
       count(*) AS records_checked,
       CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE payment_date IS NULL) END AS records_failed
FROM premiums)
