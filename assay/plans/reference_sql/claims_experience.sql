WITH book AS (
  SELECT *, row_number() OVER (PARTITION BY policy_id ORDER BY customer_id NULLS FIRST, product NULLS FIRST, channel NULLS FIRST,
    status NULLS FIRST, start_date NULLS FIRST, sum_assured NULLS FIRST, monthly_premium NULLS FIRST, payment_frequency NULLS FIRST) AS copy
  FROM policies
), insured AS (
  SELECT customer_id, smoker_status, row_number() OVER (PARTITION BY customer_id ORDER BY date_of_birth NULLS FIRST,
    gender NULLS FIRST, smoker_status NULLS FIRST, province NULLS FIRST) AS copy
  FROM customers WHERE customer_id IS NOT NULL
), kept AS (
  SELECT b.policy_id, b.product, i.smoker_status,
         (SELECT count(*) FROM claims c WHERE c.policy_id = b.policy_id AND decision = 'Approved') AS claims,
         (SELECT count(claim_amount) FROM claims c WHERE c.policy_id = b.policy_id AND decision = 'Approved') AS amounts,
         (SELECT sum(claim_amount) FROM claims c WHERE c.policy_id = b.policy_id AND decision = 'Approved') AS claimed,
         (SELECT sum(amount) FROM premiums r WHERE r.policy_id = b.policy_id AND r.status = 'Paid') AS earned
  FROM book b JOIN insured i ON i.customer_id = b.customer_id AND i.copy = 1
  WHERE b.monthly_premium > 0 AND b.copy = 1
), sums AS (
  SELECT product, smoker_status, count(*) AS policies, CAST(sum(claims) AS BIGINT) AS approved_claims, sum(amounts) AS amounts,
         coalesce(sum(claimed), 0) AS claims_paid, coalesce(sum(earned), 0) AS earned_premium
  FROM kept GROUP BY ALL
)
SELECT product, smoker_status, policies, approved_claims,
       CAST(((20000 * approved_claims + policies) // (2 * policies)) / 100 AS DECIMAL(18,2)) AS claim_frequency_pct,
       CASE WHEN amounts > 0 THEN CAST(((CAST(claims_paid * 100 AS HUGEINT) * 20000 + amounts) // (2 * amounts)) AS DECIMAL(38,6)) / 1000000 END AS avg_claim_amount,
       claims_paid, earned_premium,
       CASE WHEN earned_premium > 0 THEN CAST(((CAST(claims_paid * 2000000 AS HUGEINT) + CAST(earned_premium * 100 AS HUGEINT))
                                              // CAST(earned_premium * 200 AS HUGEINT)) / 100 AS DECIMAL(18,2)) END AS loss_ratio_pct
FROM sums
