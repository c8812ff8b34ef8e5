SELECT r.payment_id, r.policy_id, r.amount, p.expected AS expected_amount,
       CAST(r.amount - p.expected AS DECIMAL(15,2)) AS difference,
       CASE WHEN r.amount - p.expected IS NULL THEN 'unverifiable'
            WHEN abs(r.amount - p.expected) <= 0.01 THEN 'matched' ELSE 'mismatch' END AS outcome
FROM premiums r
LEFT JOIN (SELECT policy_id, min(monthly_premium) AS expected FROM policies GROUP BY policy_id) p
  ON p.policy_id = r.policy_id
WHERE r.status = 'Paid'
