WITH c AS (SELECT policy_id, count(*) AS copies FROM policies GROUP BY policy_id HAVING count(*) > 1),
v AS (SELECT policy_id, count(*) AS distinct_versions FROM (SELECT DISTINCT * FROM policies) GROUP BY policy_id)
SELECT c.policy_id, c.copies, v.distinct_versions, v.distinct_versions > 1 AS conflicting
FROM c JOIN v ON c.policy_id IS NOT DISTINCT FROM v.policy_id
