SELECT c.claim_id, c.policy_id, c.claim_date, c.claim_type, c.claim_amount, c.decision,
       NOT coalesce(c.claim_amount > p.cover, false) AS approvable
FROM claims c
LEFT JOIN (SELECT policy_id, min(sum_assured) AS cover FROM policies GROUP BY policy_id) p ON p.policy_id = c.policy_id
