WITH p AS (
  SELECT policy_id, min(monthly_premium) AS expected, min(product) AS product
  FROM policies WHERE policy_id IS NOT NULL GROUP BY policy_id
), r AS (
  SELECT p.product, CAST(date_trunc('month', r.payment_date) AS DATE) AS payment_month, r.amount, p.expected,
         CAST(r.amount - p.expected AS DECIMAL(15,2)) AS diff
  FROM premiums r LEFT JOIN p ON p.policy_id = r.policy_id
  WHERE r.status = 'Paid'
)
SELECT product, payment_month,
       CASE WHEN diff IS NULL THEN 'unverifiable' WHEN abs(diff) <= 0.01 THEN 'matched' ELSE 'mismatch' END AS outcome,
       count(*) AS payments, CAST(sum(amount) AS DECIMAL(24,2)) AS total_amount,
       CAST(sum(expected) AS DECIMAL(24,2)) AS total_expected, CAST(sum(diff) AS DECIMAL(25,2)) AS total_difference
FROM r
GROUP BY 1, 2, 3
