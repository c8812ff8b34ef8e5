WITH g AS (
  SELECT claim_type, decision, count(*) AS claim_count, count(claim_amount) AS k, sum(claim_amount) AS total,
         CAST(sum(claim_amount) * 100 AS HUGEINT) AS s
  FROM claims
  GROUP BY claim_type, decision
)
SELECT claim_type, decision, claim_count,
       CASE WHEN k > 0 THEN CAST(CAST(sign(s) * ((2 * abs(s) * 10000 + k) // (2 * k)) AS DECIMAL(38,0)) / 1000000
                                 AS DECIMAL(18,6)) END AS avg_claim_amount,
       CAST(total AS DECIMAL(24,2)) AS total_claim_amount
FROM g
