SELECT 'policies' AS child_table, 'customers' AS parent_table,
       (SELECT count(*) FROM policies) AS child_rows,
       (SELECT count(*) FROM policies WHERE customer_id IS NULL) AS null_keys,
       (SELECT count(*) FROM policies WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM customers WHERE customer_id IS NOT NULL)) AS orphan_rows,
       (SELECT count(DISTINCT customer_id) FROM policies WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM customers WHERE customer_id IS NOT NULL)) AS orphan_keys,
       (SELECT customer_id FROM policies WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM customers WHERE customer_id IS NOT NULL)
        GROUP BY customer_id ORDER BY count(*) DESC, customer_id LIMIT 1) AS top_orphan_key
UNION ALL
SELECT 'premiums' AS child_table, 'policies' AS parent_table,
       (SELECT count(*) FROM premiums) AS child_rows,
       (SELECT count(*) FROM premiums WHERE policy_id IS NULL) AS null_keys,
       (SELECT count(*) FROM premiums WHERE policy_id IS NOT NULL AND policy_id NOT IN (SELECT policy_id FROM policies WHERE policy_id IS NOT NULL)) AS orphan_rows,
       (SELECT count(DISTINCT policy_id) FROM premiums WHERE policy_id IS NOT NULL AND policy_id NOT IN (SELECT policy_id FROM policies WHERE policy_id IS NOT NULL)) AS orphan_keys,
       (SELECT policy_id FROM premiums WHERE policy_id IS NOT NULL AND policy_id NOT IN (SELECT policy_id FROM policies WHERE policy_id IS NOT NULL)
        GROUP BY policy_id ORDER BY count(*) DESC, policy_id LIMIT 1) AS top_orphan_key
UNION ALL
SELECT 'claims' AS child_table, 'policies' AS parent_table,
       (SELECT count(*) FROM claims) AS child_rows,
       (SELECT count(*) FROM claims WHERE policy_id IS NULL) AS null_keys,
       (SELECT count(*) FROM claims WHERE policy_id IS NOT NULL AND policy_id NOT IN (SELECT policy_id FROM policies WHERE policy_id IS NOT NULL)) AS orphan_rows,
       (SELECT count(DISTINCT policy_id) FROM claims WHERE policy_id IS NOT NULL AND policy_id NOT IN (SELECT policy_id FROM policies WHERE policy_id IS NOT NULL)) AS orphan_keys,
       (SELECT policy_id FROM claims WHERE policy_id IS NOT NULL AND policy_id NOT IN (SELECT policy_id FROM policies WHERE policy_id IS NOT NULL)
        GROUP BY policy_id ORDER BY count(*) DESC, policy_id LIMIT 1) AS top_orphan_key
