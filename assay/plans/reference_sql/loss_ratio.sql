WITH money AS (
  SELECT policy_id, amount AS premium, NULL AS claim, true AS of_premium FROM premiums WHERE status = 'Paid'
  UNION ALL
  SELECT policy_id, NULL, claim_amount, false FROM claims WHERE decision = 'Approved'
), totals AS (
  SELECT product, sum(premium) AS earned_premium,
         -- Claims of policies without a product have no group to be compared in.
         CASE WHEN product IS NULL THEN 0 ELSE coalesce(sum(claim), 0) END AS claims_paid, bool_or(of_premium) AS listed
  FROM money JOIN policies USING (policy_id)
  GROUP BY product
)
SELECT product, earned_premium, claims_paid,
       CAST((CAST(claims_paid * 2000000 AS HUGEINT) + CAST(earned_premium * 100 AS HUGEINT))
            // nullif(CAST(earned_premium * 200 AS HUGEINT), 0) / 100 AS DECIMAL(18,2)) AS loss_ratio_pct
FROM totals WHERE listed
