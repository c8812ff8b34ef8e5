WITH book AS (
  SELECT *, row_number() OVER (PARTITION BY policy_id ORDER BY customer_id NULLS FIRST, product NULLS FIRST, channel NULLS FIRST,
    status NULLS FIRST, start_date NULLS FIRST, sum_assured NULLS FIRST, monthly_premium NULLS FIRST, payment_frequency NULLS FIRST) AS copy FROM policies
), good AS (
  SELECT DISTINCT policy_id FROM book
  WHERE monthly_premium > 0 AND copy = 1 AND customer_id IN (SELECT customer_id FROM customers WHERE customer_id IS NOT NULL)
), one AS (SELECT DISTINCT * FROM claims)
SELECT claim_id, policy_id, claim_amount,
  CASE WHEN claim_id IS NULL OR claim_amount IS NULL OR (SELECT count(*) FROM one o WHERE o.claim_id = one.claim_id) > 1
         OR NOT EXISTS (SELECT 1 FROM good g WHERE g.policy_id = one.policy_id) THEN 'returned'
       WHEN decision = 'Repudiated' OR claim_amount > (SELECT min(sum_assured) FROM policies p WHERE p.policy_id = one.policy_id) THEN 'rejected'
       WHEN decision IS DISTINCT FROM 'Approved' THEN 'undecided'
       WHEN EXISTS (SELECT 1 FROM premiums r WHERE r.policy_id = one.policy_id AND r.status = 'Paid'
                    AND abs(r.amount - (SELECT min(monthly_premium) FROM policies p WHERE p.policy_id = one.policy_id)) > 0.01) THEN 'held'
       ELSE 'paid' END AS outcome
FROM one
