WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY policy_id ORDER BY customer_id NULLS FIRST, product NULLS FIRST, channel NULLS FIRST,
    status NULLS FIRST, start_date NULLS FIRST, sum_assured NULLS FIRST, monthly_premium NULLS FIRST, payment_frequency NULLS FIRST) AS copy
  FROM policies
), accepted AS (
  SELECT * FROM ranked WHERE copy = 1 AND monthly_premium > 0 AND customer_id IN (SELECT customer_id FROM customers)
)
SELECT product, channel, count(*) AS policy_count,
       CAST(sum(monthly_premium * CASE WHEN payment_frequency = 'Annual' THEN 1 ELSE 12 END) AS DECIMAL(27,2)) AS annualised_premium_income
FROM accepted
WHERE status = 'In-Force'
GROUP BY product, channel
