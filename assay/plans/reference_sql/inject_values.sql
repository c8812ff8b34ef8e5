WITH t AS (SELECT *, row_number() OVER (ORDER BY policy_id NULLS FIRST, customer_id NULLS FIRST, product NULLS FIRST, channel NULLS FIRST, status NULLS FIRST, start_date NULLS FIRST, sum_assured NULLS FIRST, monthly_premium NULLS FIRST, payment_frequency NULLS FIRST) AS rn FROM policies)
SELECT policy_id, customer_id, product, channel, status, start_date,
       CASE WHEN rn <= 15 THEN CAST(NULL AS DECIMAL(14,2)) ELSE sum_assured END AS sum_assured,
       monthly_premium, payment_frequency
FROM t
