SELECT product, channel, count(*) AS policy_count,
       CAST(sum(CASE WHEN payment_frequency = 'Annual' THEN monthly_premium ELSE monthly_premium * 12 END)
            AS DECIMAL(27,2)) AS annualised_premium_income
FROM policies
WHERE status = 'In-Force' AND monthly_premium > 0
GROUP BY product, channel
