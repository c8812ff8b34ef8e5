SELECT * FROM policies
UNION ALL
(SELECT * FROM policies ORDER BY policy_id NULLS FIRST, customer_id NULLS FIRST, product NULLS FIRST, channel NULLS FIRST, status NULLS FIRST, start_date NULLS FIRST, sum_assured NULLS FIRST, monthly_premium NULLS FIRST, payment_frequency NULLS FIRST LIMIT 1)
