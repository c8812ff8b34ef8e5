WITH known AS (SELECT DISTINCT customer_id FROM customers WHERE customer_id IS NOT NULL),
cover AS (SELECT policy_id, min(sum_assured) AS cover, min(monthly_premium) AS expected FROM policies GROUP BY policy_id)
SELECT 'DQ01' AS rule_id, 'dw.policies' AS table_name, policy_id AS record_key FROM policies WHERE sum_assured IS NULL
UNION ALL SELECT 'DQ02', 'dw.customers', customer_id FROM customers WHERE gender IS NULL
UNION ALL SELECT 'DQ03', 'dw.policies', policy_id FROM policies WHERE monthly_premium IS NULL OR monthly_premium <= 0
UNION ALL SELECT 'DQ04', 'dw.policies', policy_id FROM policies WHERE start_date > DATE '2026-07-01'
UNION ALL SELECT 'DQ05', 'dw.customers', customer_id FROM customers
  WHERE date_of_birth IS NULL OR (2026 - year(date_of_birth)) NOT BETWEEN 18 AND 90
UNION ALL SELECT 'DQ06', 'dw.policies', policy_id FROM (
  SELECT policy_id, row_number() OVER (PARTITION BY policy_id ORDER BY policy_id NULLS FIRST, customer_id NULLS FIRST, product NULLS FIRST, channel NULLS FIRST, status NULLS FIRST, start_date NULLS FIRST, sum_assured NULLS FIRST, monthly_premium NULLS FIRST, payment_frequency NULLS FIRST) AS rn FROM policies) WHERE rn > 1
UNION ALL SELECT 'DQ07', 'dw.policies', policy_id FROM policies
  WHERE customer_id IS NULL OR customer_id NOT IN (SELECT customer_id FROM known)
UNION ALL SELECT 'DQ08', 'dw.customers', customer_id FROM customers
  WHERE province IS NOT NULL AND province NOT IN ('Gauteng', 'Western Cape', 'KwaZulu-Natal', 'Eastern Cape', 'Free State', 'Limpopo', 'Mpumalanga', 'North West', 'Northern Cape')
UNION ALL SELECT 'DQ09', 'dw.claims', c.claim_id FROM claims c LEFT JOIN cover p ON p.policy_id = c.policy_id
  WHERE c.claim_amount > p.cover
UNION ALL SELECT 'DQ10', 'dw.premiums', r.payment_id FROM premiums r LEFT JOIN cover p ON p.policy_id = r.policy_id
  WHERE r.status = 'Paid' AND abs(r.amount - p.expected) > 0.01
