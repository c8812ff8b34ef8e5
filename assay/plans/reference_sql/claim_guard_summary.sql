WITH p AS (
  SELECT policy_id, min(sum_assured) AS cover, min(product) AS product
  FROM policies WHERE policy_id IS NOT NULL GROUP BY policy_id
), c AS (
  SELECT p.product, c.decision, c.claim_amount, p.cover, coalesce(c.claim_amount > p.cover, false) AS over
  FROM claims c LEFT JOIN p ON p.policy_id = c.policy_id
)
SELECT product, decision, count(*) AS claims, count(*) FILTER (WHERE over) AS non_approvable,
       CAST(coalesce(sum(claim_amount) FILTER (WHERE over), 0) AS DECIMAL(24,2)) AS non_approvable_amount,
       CAST(coalesce(sum(claim_amount - cover) FILTER (WHERE over), 0) AS DECIMAL(24,2)) AS excess_over_cover
FROM c
GROUP BY 1, 2
