WITH book AS (
  SELECT *, monthly_premium IS NULL OR monthly_premium <= 0 AS f03,
    row_number() OVER (PARTITION BY policy_id ORDER BY customer_id NULLS FIRST, product NULLS FIRST, channel NULLS FIRST,
      status NULLS FIRST, start_date NULLS FIRST, sum_assured NULLS FIRST, monthly_premium NULLS FIRST, payment_frequency NULLS FIRST) > 1 AS f06,
    NOT EXISTS (SELECT 1 FROM customers c WHERE c.customer_id = policies.customer_id) AS f07
  FROM policies
), cases(left_out, r03, r06, r07, r09) AS (VALUES
  ('DQ03', true, false, false, false), ('DQ06', false, true, false, false), ('DQ07', false, false, true, false),
  ('DQ09', false, false, false, true), ('all', true, true, true, true), ('none', false, false, false, false)
), p AS (
  SELECT left_out, b.*, r03 AND f03 OR r06 AND f06 OR r07 AND f07 AS gone FROM cases, book b
), ids AS (
  SELECT left_out, policy_id, bool_and(gone) AS gone FROM p WHERE policy_id IS NOT NULL GROUP BY ALL
), r AS (
  SELECT s.left_out, x.amount, x.status, coalesce(i.gone, false) AS gone
  FROM cases s CROSS JOIN premiums x LEFT JOIN ids i ON i.left_out = s.left_out AND i.policy_id = x.policy_id
), c AS (
  SELECT s.left_out, x.claim_amount, x.decision,
         coalesce(i.gone, false) OR r09 AND coalesce(x.claim_amount > (SELECT min(sum_assured) FROM policies q WHERE q.policy_id = x.policy_id), false) AS gone
  FROM cases s CROSS JOIN claims x LEFT JOIN ids i ON i.left_out = s.left_out AND i.policy_id = x.policy_id
), ps AS (
  SELECT left_out, count(*) FILTER (gone) AS policies_left_out, count(*) FILTER (NOT gone AND status = 'In-Force') AS inforce_policies,
         sum(sum_assured) FILTER (NOT gone AND status = 'In-Force') AS total_exposure,
         sum(monthly_premium * CASE WHEN payment_frequency = 'Annual' THEN 1 ELSE 12 END)
           FILTER (NOT gone AND status = 'In-Force' AND monthly_premium > 0) AS annual_premium_income,
         count(*) FILTER (NOT gone AND status = 'Lapsed') AS lapsed, count(*) FILTER (NOT gone) AS n
  FROM p GROUP BY left_out
), rs AS (
  SELECT left_out, count(*) FILTER (gone) AS premiums_left_out, CAST(100 * sum(amount) FILTER (NOT gone AND status = 'Paid') AS HUGEINT) AS paid FROM r GROUP BY left_out
), cs AS (
  SELECT left_out, count(*) FILTER (gone) AS claims_left_out, CAST(100 * sum(claim_amount) FILTER (NOT gone AND decision = 'Approved') AS HUGEINT) AS approved FROM c GROUP BY left_out
)
SELECT left_out, policies_left_out, premiums_left_out, claims_left_out, inforce_policies, total_exposure, annual_premium_income,
       CAST(((20000 * lapsed + n) // (2 * n)) / 100 AS DECIMAL(5,2)) AS overall_lapse_rate_pct,
       CAST(((20000 * approved + paid) // (2 * paid)) / 100 AS DECIMAL(18,2)) AS overall_loss_ratio_pct
FROM ps JOIN rs USING (left_out) JOIN cs USING (left_out)
