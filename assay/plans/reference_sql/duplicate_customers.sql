WITH c AS (SELECT customer_id, count(*) AS copies FROM customers GROUP BY customer_id HAVING count(*) > 1),
v AS (SELECT customer_id, count(*) AS distinct_versions FROM (SELECT DISTINCT * FROM customers) GROUP BY customer_id),
r AS (SELECT customer_id, count(*) AS policy_rows FROM policies WHERE customer_id IS NOT NULL GROUP BY customer_id)
SELECT c.customer_id, c.copies, v.distinct_versions, v.distinct_versions > 1 AS conflicting,
       coalesce(r.policy_rows, 0) AS policy_rows
FROM c JOIN v ON c.customer_id IS NOT DISTINCT FROM v.customer_id
LEFT JOIN r ON r.customer_id = c.customer_id
