WITH known AS (SELECT DISTINCT customer_id FROM customers WHERE customer_id IS NOT NULL),
t AS (
  SELECT p.*,
         row_number() OVER (PARTITION BY p.policy_id
                            ORDER BY p.policy_id NULLS FIRST, p.customer_id NULLS FIRST, p.product NULLS FIRST,
                                     p.channel NULLS FIRST, p.status NULLS FIRST, p.start_date NULLS FIRST,
                                     p.sum_assured NULLS FIRST, p.monthly_premium NULLS FIRST,
                                     p.payment_frequency NULLS FIRST) AS rn,
         k.customer_id IS NULL AS f07
  FROM policies p LEFT JOIN known k ON k.customer_id = p.customer_id
), gated AS (
  SELECT policy_id, customer_id, product, channel, status, start_date, sum_assured, monthly_premium,
         payment_frequency,
         list_filter([CASE WHEN sum_assured IS NULL THEN 'DQ01' END,
                      CASE WHEN monthly_premium IS NULL OR monthly_premium <= 0 THEN 'DQ03' END,
                      CASE WHEN start_date > DATE '2026-07-01' THEN 'DQ04' END,
                      CASE WHEN rn > 1 THEN 'DQ06' END,
                      CASE WHEN f07 THEN 'DQ07' END], lambda x: x IS NOT NULL) AS failed_rules,
         CASE WHEN monthly_premium IS NULL OR monthly_premium <= 0 OR rn > 1 OR f07 THEN 'returned'
              ELSE 'accepted' END AS outcome
  FROM t
), kept_p AS (
  SELECT policy_id, customer_id, product, channel, status, start_date, sum_assured, monthly_premium,
         payment_frequency
  FROM gated WHERE outcome = 'accepted'
), kept_ids AS (SELECT DISTINCT policy_id FROM kept_p WHERE policy_id IS NOT NULL),
kept_r AS (SELECT * FROM premiums WHERE policy_id IN (SELECT policy_id FROM kept_ids)),
kept_c AS (SELECT * FROM claims WHERE policy_id IN (SELECT policy_id FROM kept_ids))
SELECT * FROM gated
