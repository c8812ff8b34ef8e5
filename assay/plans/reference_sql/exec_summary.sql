WITH p AS (
  SELECT count(*) FILTER (WHERE status = 'In-Force') AS inforce_policies,
         sum(CASE WHEN status = 'In-Force' THEN sum_assured END) AS total_exposure,
         sum(CASE WHEN status = 'In-Force' AND monthly_premium > 0 THEN
               CASE WHEN payment_frequency = 'Annual' THEN monthly_premium ELSE monthly_premium * 12 END END)
           AS annual_premium_income,
         count(*) FILTER (WHERE status = 'Lapsed') AS lapsed, count(*) AS total
  FROM policies
), r AS (
  SELECT CAST((SELECT sum(claim_amount) FROM claims WHERE decision = 'Approved') * 100 AS HUGEINT) AS n,
         CAST((SELECT sum(amount) FROM premiums WHERE status = 'Paid') * 100 AS HUGEINT) AS d
)
SELECT inforce_policies, CAST(total_exposure AS DECIMAL(24,2)) AS total_exposure,
       CAST(annual_premium_income AS DECIMAL(27,2)) AS annual_premium_income,
       CASE WHEN total > 0 THEN CAST(((20000 * lapsed + total) // (2 * total)) / 100 AS DECIMAL(5,2)) END
         AS overall_lapse_rate_pct,
       CASE WHEN d <> 0 THEN CAST(sign(n) * sign(d) * ((20000 * abs(n) + abs(d)) // (2 * abs(d))) / 100
                                  AS DECIMAL(18,2)) END AS overall_loss_ratio_pct
FROM p, r
