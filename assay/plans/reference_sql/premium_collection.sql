WITH p AS (
  SELECT policy_id, min(product) AS product FROM policies WHERE policy_id IS NOT NULL GROUP BY policy_id
), r AS (
  SELECT p.product, CAST(date_trunc('month', r.payment_date) AS DATE) AS payment_month, r.status, r.amount
  FROM premiums r LEFT JOIN p ON p.policy_id = r.policy_id
), g AS (
  SELECT product, payment_month, count(*) AS payments,
         count(*) FILTER (WHERE status = 'Paid') AS paid,
         count(*) FILTER (WHERE status = 'Missed') AS missed,
         count(*) FILTER (WHERE status IS NULL OR status NOT IN ('Paid', 'Missed')) AS other,
         CAST(coalesce(sum(amount) FILTER (WHERE status = 'Paid'), 0) AS DECIMAL(24,2)) AS paid_amount
  FROM r GROUP BY 1, 2
)
SELECT product, payment_month, payments, paid, missed, other, paid_amount,
       CAST(((20000 * paid + payments) // (2 * payments)) / 100 AS DECIMAL(5,2)) AS collection_rate_pct
FROM g
